"""Readers and writers for Parquet tables, CSV tables and dirty CSV exports."""
