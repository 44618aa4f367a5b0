"""Column expressions: field parsing and validation, text rendering."""
