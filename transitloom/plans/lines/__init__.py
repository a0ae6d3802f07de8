"""Queries on line topology and observed journeys."""
