"""Structured Streaming jobs: decoding, running averages, rollups, ingest."""
