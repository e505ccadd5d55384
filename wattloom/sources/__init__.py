"""Data sources and sinks: Parquet directories, SQL databases and CSV worksheets."""
