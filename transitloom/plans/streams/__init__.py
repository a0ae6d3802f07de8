"""Queries that replay a table through a streaming job and return its final state."""
