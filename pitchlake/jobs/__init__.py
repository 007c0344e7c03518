"""Runnable jobs: each takes a SparkSession and the folder holding the lake's
tables (``<name>.parquet`` per table) and returns a DataFrame."""
