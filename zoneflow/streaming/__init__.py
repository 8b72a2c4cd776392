"""Structured Streaming jobs: ingest, running counts and late-row quarantine."""
