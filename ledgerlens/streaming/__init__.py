"""Incremental jobs over arriving files (Structured Streaming)."""
