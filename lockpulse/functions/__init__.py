"""Column expressions: exact rates, text patterns, time arithmetic, ordinals."""
