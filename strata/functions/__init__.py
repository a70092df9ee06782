"""Column expressions: labelling rules, text parsers, distances and keys."""
