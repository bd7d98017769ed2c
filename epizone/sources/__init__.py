"""Readers and writers: Parquet tables, raw CSV files, report CSVs, JDBC and the catalog."""
