"""Column-level conversions of the raw extract, one value type at a time."""
