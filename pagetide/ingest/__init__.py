"""Parsing of feed lines and log records into typed events, with health checks for both sources."""
