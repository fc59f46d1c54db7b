"""Column expressions: lenient number parsing, UTC time parts, labels, money."""
