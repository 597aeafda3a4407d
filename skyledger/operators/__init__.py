"""DataFrame-to-DataFrame transformations that do not read or overwrite stored tables."""
