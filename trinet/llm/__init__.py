"""Preparing text for language-model training: deduplication, filtering, tokenising, formatting."""
