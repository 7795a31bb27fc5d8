"""The three reports, the jobs that maintain their tables, and audits of those tables."""
