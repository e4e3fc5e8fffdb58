"""Column expressions for dates, money, text, sketches and JSON values, using only Spark built-in functions."""
