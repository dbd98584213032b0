"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also accept ``out_dir``, which defaults to a new temporary directory.
Read-only jobs return a lazily evaluated DataFrame. Jobs that can be expressed in SQL have a DuckDB
reference query in a file of the same name, which the tests use to verify their output.
"""
