"""Batch jobs over the stored tables; each takes (spark, root) and returns a DataFrame."""
