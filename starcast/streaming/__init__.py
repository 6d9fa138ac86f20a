"""Streaming jobs.

Each job processes the input that has arrived since its last run in the same ``work_dir`` and then returns its
table; with ``every="1 minute"`` it runs continuously instead. Results are unaffected by late, duplicate or
out-of-order input, batch boundaries and restarts. For that reason no job sets a watermark, which would drop input.

Each ``*_sql`` module provides DuckDB reference queries for testing the corresponding job module.
"""
