"""Runnable jobs. Each takes a SparkSession and the input feed directory, and returns its result.

Jobs that write tables also take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Each `*_sql` module is a DuckDB SQL reference implementation that the tests compare with the matching job module.
"""
