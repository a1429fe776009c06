"""Operators that prepare training text: scoring, deduplication, cleaning and packing."""
