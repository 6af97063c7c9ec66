"""Reusable DataFrame operators: keys, lookups, quality checks and metrics."""
