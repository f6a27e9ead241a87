"""Column-level rules (native Spark expressions)."""
