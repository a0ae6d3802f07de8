"""Validate, merge and analyse timetable snapshots."""
