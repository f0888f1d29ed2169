"""Column expressions shared by the jobs: timestamps, strict JSON, row fingerprints, backoff."""
