"""Column expressions: time, geometry, map projection, categories and JSON values."""
