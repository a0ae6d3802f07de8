"""Column expressions for clock times, codes, numbers, names and locations in transit data."""
