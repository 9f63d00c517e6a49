"""Column expressions shared by the operators: keys, local time, text patterns, ranking."""
