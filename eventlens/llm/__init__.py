"""Preparing text for language models: deduplication, filtering, tokenization and packing."""
