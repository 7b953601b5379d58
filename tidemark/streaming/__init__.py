"""Structured Streaming jobs: incremental file ingestion and table stream copies."""
