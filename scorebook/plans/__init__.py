"""Batch jobs that write warehouse tables, from individual loads to the end-to-end refresh pipeline."""
