"""Column expressions for validating scans and parsing their values."""
