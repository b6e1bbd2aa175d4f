"""Structured Streaming jobs: running fleet totals and incremental payload ingest."""
