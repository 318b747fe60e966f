"""Incremental runs and Structured Streaming variants of the extracts."""
