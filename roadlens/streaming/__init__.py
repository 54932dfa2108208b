"""Structured Streaming jobs: continuous aggregates and exactly-once upload ingest."""
