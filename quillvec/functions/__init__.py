"""Column expressions and executor-side Arrow helpers."""
