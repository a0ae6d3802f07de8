"""Queries on the catalog and its compressed timetable archives."""
