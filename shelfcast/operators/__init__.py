"""DataFrame transformations that operate on any number of demand series."""
