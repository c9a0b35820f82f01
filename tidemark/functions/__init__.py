"""Column expressions and user functions registered for SQL."""
