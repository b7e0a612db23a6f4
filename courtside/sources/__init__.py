"""Readers and writers: raw league files, header CSV, stored Parquet tables, JDBC."""
