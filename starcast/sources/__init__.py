"""Readers for the input files, and writers for tables and CSV exports."""
