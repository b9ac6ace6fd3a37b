"""I/O for Parquet tables, delimited text, zip archives, scratch space and job outputs."""
