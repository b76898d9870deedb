"""DataFrame transformations that process all pools at once."""
