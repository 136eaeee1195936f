"""Column expressions: keys, geometry, labels and JSON renderings."""
