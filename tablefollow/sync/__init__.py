"""Per-table syncing: sync cycles, run records and the polling service."""
