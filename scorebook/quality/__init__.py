"""Data quality checks. Valid data produces no findings."""
