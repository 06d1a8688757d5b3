"""Structured Streaming jobs: ingest, rollups kept current and the latest reading."""
