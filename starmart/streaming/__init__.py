"""Incremental versions of warehouse metrics over Structured Streaming."""
