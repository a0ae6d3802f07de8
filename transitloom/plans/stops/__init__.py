"""Geospatial queries on stops."""
