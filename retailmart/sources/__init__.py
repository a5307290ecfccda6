"""Readers and writers: landed tables, CSV files, Parquet folders and catalog tables."""
