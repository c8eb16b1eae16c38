"""Column-level helpers: JSON shape tests, time conversion, hashing, text."""
