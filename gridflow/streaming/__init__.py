"""Structured Streaming jobs: window counts with exact lateness, per-bee state, ingest and saving."""
