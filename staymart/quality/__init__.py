"""Data quality checks: pre-load source validation, post-load star validation, and reconciliation of the two."""
