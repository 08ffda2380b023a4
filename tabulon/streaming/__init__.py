"""Structured Streaming versions of the counting and ingest jobs."""
