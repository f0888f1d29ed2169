"""Data sources and destinations: Parquet tables, JDBC databases and text dumps."""
