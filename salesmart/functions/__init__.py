"""Column expressions for string parsing, money arithmetic, periods and CSV lines."""
