"""DataFrame transformations, grouped by analysis area."""
