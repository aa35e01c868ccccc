"""Column expressions for money, dates, text and labels, made of built-in functions only."""
