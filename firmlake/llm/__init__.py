"""Operators for preparing language-model training text: parsing, filtering, deduplication, mixing, encoding."""
