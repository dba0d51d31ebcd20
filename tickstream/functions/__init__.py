"""Column expressions, and ways to make an analyst's own formulas callable from SQL."""
