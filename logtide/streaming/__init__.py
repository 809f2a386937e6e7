"""Structured Streaming jobs: ingestion with replay-safe writes and stateful counts."""
