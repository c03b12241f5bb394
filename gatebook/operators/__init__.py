"""DataFrame-to-DataFrame transformations. Operators never modify stored tables."""
