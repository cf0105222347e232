"""Batch jobs. Each takes ``(spark, source)`` and returns a DataFrame."""
