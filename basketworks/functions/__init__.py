"""Column expressions shared by the operators: text keys, labels, dates and exact rounding."""
