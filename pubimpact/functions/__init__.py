"""Column expressions that parse and format individual values, with no table access."""
