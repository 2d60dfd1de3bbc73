"""Operators for preparing language-model training text: scoring, filtering,
deduplication, decontamination, tokenizing, chat packing and sharding."""
