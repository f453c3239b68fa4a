"""Readers and writers for tables, point files, job output and intermediate data."""
