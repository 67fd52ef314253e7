"""Runnable jobs: each takes a SparkSession and the folder holding the input tables
(``<name>.parquet``), runs one report end to end and returns its result as a DataFrame.

SQL beside a job states the same result for DuckDB over views named like the
tables; the test-suite compares the two.
"""
