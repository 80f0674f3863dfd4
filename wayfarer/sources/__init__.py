"""Readers and writers: Parquet tables, text folders, JDBC ranges, topic records and sinks."""
