"""Spark analytics for a live stream of page-creation events."""

__version__ = "0.1.0"
