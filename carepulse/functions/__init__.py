"""Column expressions and parameter helpers shared by every query."""
