"""Column expressions. Each function takes column names and returns a built-in Spark expression."""
