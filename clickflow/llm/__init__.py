"""Corpus preparation for language-model training: deduplication, filters,
tokenization, packing, sharding and search over document tables."""
