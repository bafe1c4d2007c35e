"""Column expressions and supporting schema helpers."""
