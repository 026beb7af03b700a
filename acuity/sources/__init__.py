"""Readers, ingest steps and sinks for the source tables."""
