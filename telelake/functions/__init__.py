"""Column expressions shared by the operators: validation rules, parsing, keys and rounding."""
