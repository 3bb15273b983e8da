"""Column expressions for JSON records, labels and timestamps."""
