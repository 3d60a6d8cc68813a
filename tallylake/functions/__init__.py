"""Column expressions and their supporting per-value JSON helpers."""
