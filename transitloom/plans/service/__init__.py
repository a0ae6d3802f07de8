"""Queries on scheduled service and transit networks."""
