"""Readers and writers for input tables, the posting store, CSV files and SQL databases."""
