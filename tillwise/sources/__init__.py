"""Readers and writers for Parquet tables, raw CSV exports and clean CSV files."""
