"""Queries on real-time API responses."""
