"""Preparation of language-model training text: filtering, deduplication, search, mixing, packing."""
