"""Column expressions: id and value parsing, name normalization, fuzzy matching and CSV fields."""
