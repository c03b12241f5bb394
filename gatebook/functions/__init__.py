"""Column expressions. All use built-in Spark functions, so no Python runs on the executors."""
