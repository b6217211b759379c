"""Column expressions shared by batch and streaming jobs."""

from encore.functions.codec import (
    REASONS, decode_fields, encode_value, format_double, reject_reason,
)

__all__ = ["REASONS", "decode_fields", "encode_value", "format_double", "reject_reason"]
