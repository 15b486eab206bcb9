"""Preparation of language-model training data: archives, packing, deduplication, filtering."""
