"""Readers and writers for input directories, the store, CSV files and SQL views."""
