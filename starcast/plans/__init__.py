"""Batch jobs.

Each job takes a Spark session and a data directory and returns a DataFrame. Jobs that write output
also take a ``work_dir``. Each ``*_sql`` module provides DuckDB SQL reference implementations of the
jobs in its sibling module, which the tests use to verify their results.
"""
