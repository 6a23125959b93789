"""Readers for the raw sources, each with a declared schema."""
