"""Structured Streaming versions of the export ingest jobs."""
