"""Structured Streaming into tables that stay current and survive restarts exactly once."""

from multimodel.streaming.ingest import folder_stream, keep_current, table_stream

__all__ = ["folder_stream", "keep_current", "table_stream"]
