"""Column expressions shared by the analyses: date parsing, labels and keys."""
