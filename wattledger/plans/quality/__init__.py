"""Data quality checks for missing, mislabelled, stale or inconsistent data in the stored feeds."""
