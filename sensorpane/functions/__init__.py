"""Column expressions: payload parsing, key repair and time arithmetic."""
