"""Column expressions for cleaning text, numbers, timestamps and JSON."""
