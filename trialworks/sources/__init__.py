"""I/O for Parquet tables, text files, folders and incrementally updated tables."""
