"""Structured Streaming jobs: file loaders, consumers of the raw table and live tables."""
