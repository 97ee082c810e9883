"""Readers and writers: parquet tables, CSV extracts, stored tables and JSON exports."""
