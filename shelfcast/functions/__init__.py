"""Column expressions: dates, numbers, CSV text, forecast errors and p-values."""
