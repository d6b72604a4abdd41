"""DataFrame transforms. Each takes and returns a DataFrame."""
