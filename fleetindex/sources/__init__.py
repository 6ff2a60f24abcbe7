"""Readers and writers: Parquet tables, inventory parts, CSV, JDBC, object listing."""
