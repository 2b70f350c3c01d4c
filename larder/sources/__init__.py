"""Readers and writers: Parquet tables, CSV files, uploaded lists, workbooks."""
