"""Readers for the raw inputs: Parquet tables, text files and archives."""
