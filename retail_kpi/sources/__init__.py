"""Readers and writers: Parquet tables, delimited text feeds, CSV, JSON."""
