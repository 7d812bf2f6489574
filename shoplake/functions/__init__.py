"""Column-level helpers for parsing, categorical values, dates and expressions."""
