"""Readers and writers for Parquet tables, CSV files and tables with atomic loads."""
