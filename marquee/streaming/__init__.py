"""Structured Streaming versions of the rating feed and the catalogue landing."""
