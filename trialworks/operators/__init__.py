"""DataFrame-to-DataFrame transformations with no hard-coded paths."""
