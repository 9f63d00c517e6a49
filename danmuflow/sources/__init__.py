"""Readers and writers: Parquet tables, JDBC databases, CSV files and JSON exports."""
