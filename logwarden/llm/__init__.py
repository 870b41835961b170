"""Preparation of language-model training data: search, filtering, token
counts, decontamination, deduplication, archives, classifiers and packing."""
