"""Readers and writers: flat files, Parquet directories, catalog tables and JDBC databases."""
