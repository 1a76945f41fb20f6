"""Structured Streaming versions of the ingest, merge and signal jobs."""
