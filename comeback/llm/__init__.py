"""Operators that prepare text for training language models: deduplication, mixing, sharding, packing."""
