"""Readers and writers: CSV landing, versioned Parquet tables, layouts and views."""
