"""Readers and writers: parquet tables, delivered CSV files, rule tables, JDBC."""
