"""Queries that validate snapshots and merge them into the timetable history."""
