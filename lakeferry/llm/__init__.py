"""Preparation of text corpora for language models: deduplication, filtering, tokenising and packing."""
