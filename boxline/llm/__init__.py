"""Preparing text for language-model training: cleaning, deduplicating, tokenising and packing."""
