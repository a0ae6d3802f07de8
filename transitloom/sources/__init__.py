"""Readers and writers: input tables, archives, landed responses and the table store."""
