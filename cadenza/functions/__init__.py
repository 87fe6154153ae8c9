"""Column expressions and joins shared by every layer."""
