"""Structured Streaming jobs: weather ingest, the keyed reading store and incremental scoring."""
