"""Operators that prepare text corpora for model training: deduplication, filtering, mixing, packing and search."""
