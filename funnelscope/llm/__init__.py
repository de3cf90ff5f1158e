"""Preparing text for language-model training: filtering, deduplication, search, scoring, mixing and packing."""
