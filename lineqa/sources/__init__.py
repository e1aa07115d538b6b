"""Readers: Parquet tables, CSV files and stored-file listings."""
