"""Structured Streaming jobs: running counts and a continuous keyed upsert."""
