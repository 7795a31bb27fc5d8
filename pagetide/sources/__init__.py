"""Data sources and sinks: input tables, the event log and stored tables."""
