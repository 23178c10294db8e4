"""Storage layer: landing directories, Parquet tables and the warehouse."""
