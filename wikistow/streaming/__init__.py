"""Incremental refresh of the archive with Structured Streaming."""
