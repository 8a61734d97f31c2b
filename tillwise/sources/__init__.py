"""Data sources and sinks: Parquet and CSV folders, raw till files and databases."""
