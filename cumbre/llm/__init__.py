"""Corpus preparation for language-model training: filtering, deduplication,
tokenising, packing and vector search over tables of documents."""
