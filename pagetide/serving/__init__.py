"""Serving layer for single and bulk read requests."""
