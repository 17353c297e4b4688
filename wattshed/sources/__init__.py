"""Readers and writers for Parquet tables, bulk CSV files, timing logs and file streams."""
