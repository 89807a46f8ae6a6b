"""Column expressions: dates, text, delimited lines, JSON values, money and masking."""
