"""Batch entry points that take DataFrames or folders and store their results."""
