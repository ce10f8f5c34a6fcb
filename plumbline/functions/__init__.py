"""Column expressions and aggregates, all evaluated natively by Spark."""
