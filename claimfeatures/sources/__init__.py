"""Readers and writers: Parquet tables, delimited text, feature files, JDBC."""
