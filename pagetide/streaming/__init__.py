"""Structured Streaming jobs for the feed relay, ingestion and incrementally updated tables."""
