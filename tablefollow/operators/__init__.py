"""Table-agnostic DataFrame operators: keyset pagination, merges and running aggregates."""
