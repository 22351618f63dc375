"""Data sources and sinks: the odds feed, raw files, Parquet tables and the catalog."""
