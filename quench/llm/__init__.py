"""Operators that prepare text for training language models: clean, deduplicate, tokenize, shard."""
