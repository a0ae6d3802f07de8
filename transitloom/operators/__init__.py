"""DataFrame transformations that process all datasets, lines and days at once."""
