"""Column expressions built from native Spark functions, so no rows are serialized to Python."""
