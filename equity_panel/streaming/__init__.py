"""Structured Streaming versions of landing and its derived tables."""
