"""Column expressions: JSON cells, exact rounding and dates."""
