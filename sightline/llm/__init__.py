"""Preparation of language-model training data: filtering, deduplication, tokenising and packing."""
