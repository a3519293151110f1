"""Incremental jobs over arriving files and cells (Structured Streaming)."""
