"""Structured Streaming versions of chart ingest and first-day features."""
