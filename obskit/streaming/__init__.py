"""Structured Streaming ingest of station files as they arrive."""
