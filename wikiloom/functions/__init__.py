"""Column expressions for text, markup, JSON, timestamps and vectors."""
