"""Preparation of language-model training text: deduplication, filtering, mixing, tokenising and scoring."""
