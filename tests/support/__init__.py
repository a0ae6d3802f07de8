"""Shared test helpers: data builders, comparisons and pure-Python reference implementations."""
