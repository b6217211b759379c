"""Structured Streaming jobs: ingest, scoring, running and windowed statistics, retraining."""
