"""Text preparation for LLM training: archive, extract, filter, deduplicate, mix and pack."""
