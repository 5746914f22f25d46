"""Column expressions and lookup values shared by the reports and models."""
