"""Predefined job runs over a data directory: functions that take ``(spark, data_dir)`` and return a DataFrame.

A plan reads the input tables, runs one job, and returns its result. Any output is written to a new
workspace in ``spark.checkpoint.dir``, then read back and returned. The data directory is never modified.

Each module has a companion ``NAME_sql`` module with equivalent DuckDB SQL queries, used as a reference in tests.
"""
