"""Data sources and sinks: landing folders and Parquet tables."""
