"""Structured Streaming jobs: payload ingest and the step log."""
