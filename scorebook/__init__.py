"""Scorebook: a Spark warehouse for ball-by-ball cricket records, from JSON files to a star schema."""

__version__ = "0.1.0"
