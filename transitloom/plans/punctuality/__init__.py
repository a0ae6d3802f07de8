"""Queries on delays, headways and delivered service."""
