"""Composite jobs and one job per named query, each taking ``(spark, tables_dir)``."""
