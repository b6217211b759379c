"""Readers and writers: Parquet tables, CSV exports, document stores and topics."""

from encore.sources.tables import load_table, write_table, read_table
from encore.sources.files import read_listens_csv, read_songs_csv, write_csv
from encore.sources.store import read_collection, write_collection, conform
from encore.sources.topic import (
    read_message_stream, read_message_folder_stream, write_messages, read_messages,
)

__all__ = [
    "load_table", "write_table", "read_table",
    "read_listens_csv", "read_songs_csv", "write_csv",
    "read_collection", "write_collection", "conform",
    "read_message_stream", "read_message_folder_stream", "write_messages", "read_messages",
]
