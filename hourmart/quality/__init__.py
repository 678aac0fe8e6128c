"""Data quality checks, entry-level audits, and reconciliations between tables."""
