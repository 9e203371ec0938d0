"""Column expressions for parsing, classifying and aggregating values."""
