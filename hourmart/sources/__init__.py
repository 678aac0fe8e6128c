"""Schema definitions and readers for the source tables."""
