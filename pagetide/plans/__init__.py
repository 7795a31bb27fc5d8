"""Query plan utilities: lineage truncation, concurrent jobs and SQL cross-checks."""
