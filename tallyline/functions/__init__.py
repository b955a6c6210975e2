"""Column expressions for splitting, parsing and formatting delimited text."""
