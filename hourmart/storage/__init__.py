"""Output storage: published tables, views and shared scratch space."""
