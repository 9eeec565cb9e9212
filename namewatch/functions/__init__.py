"""Column expressions for text, JSON values, UTC time and report formatting."""
