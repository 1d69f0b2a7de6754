"""Reading and writing: declared schemas, Parquet feeds, typed CSV reads, sinks and stored tables."""
