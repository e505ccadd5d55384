"""Column expressions and date/time utilities shared by the operators."""
