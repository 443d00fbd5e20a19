"""Data sources and sinks: topics, Parquet tables, database tables and CSV name lists."""
