"""Readers of the raw sources and storage of result tables."""
