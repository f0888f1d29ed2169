"""Process thousands of tables at once by joining their combined rows to per-table settings."""
