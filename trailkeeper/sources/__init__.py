"""Data sources and sinks: Parquet directories, relational databases, JSON Lines and raw polls."""
