"""Column expressions shared by the operators: all built from ``pyspark.sql.functions``."""
