"""Data sources and sinks: files, Parquet tables, SQL databases and the search service."""
