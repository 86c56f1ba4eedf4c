"""Operators for preparing language-model training text: tokenising, filtering, deduplicating, packing."""
