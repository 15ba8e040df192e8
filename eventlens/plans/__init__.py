"""Jobs: read tables by location, run operators, write and return results."""
