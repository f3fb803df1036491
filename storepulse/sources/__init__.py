"""Readers and writers: Parquet tables, landed CSV files, Parquet sinks."""
