"""Data quality checks on the raw lines of every input."""
