"""Data sources and sinks: CSV exports, incoming files, Parquet and databases."""
