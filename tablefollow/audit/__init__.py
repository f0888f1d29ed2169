"""Read-only audits that reconcile destinations with sources and find changes missed by polling."""
