"""Data sources and sinks: CSV and JSON files, Parquet tables and databases."""
