"""Readers and writers: Parquet tables, raw CSV lines, CSV files, JDBC and table stores."""
