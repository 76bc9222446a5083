"""Readers and writers: the raw Parquet tables, CSV, price-index payloads, staged Parquet, JDBC."""
