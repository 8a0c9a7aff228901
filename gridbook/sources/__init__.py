"""Readers and writers for Parquet tables, CSV files, the landing zone and commit-based tables."""
