"""Column expressions: text cleaning, tokenizing and reference extraction."""
