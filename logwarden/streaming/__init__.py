"""Structured Streaming jobs: ingest streams and keyed-state scorers."""
