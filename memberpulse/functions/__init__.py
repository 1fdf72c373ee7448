"""Column expressions: academic-year arithmetic and text, email and time cleaning."""
