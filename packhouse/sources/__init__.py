"""I/O for Parquet directories, SQL databases and shared scratch storage."""
