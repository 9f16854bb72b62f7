"""Readers: Parquet tables, typed CSV, text trees, station CSV files of mixed dialects, point text."""
