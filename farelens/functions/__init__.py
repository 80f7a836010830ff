"""Column expressions and other small helpers that never trigger a Spark job."""
