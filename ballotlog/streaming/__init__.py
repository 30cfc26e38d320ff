"""Structured Streaming versions of the ingest, isolation and statistics jobs."""
