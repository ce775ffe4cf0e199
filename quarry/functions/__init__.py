"""Column expressions shared by the operators: statistics, text matching and hashing."""
