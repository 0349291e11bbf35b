"""Data sources and storage: files, tables, indexes and experiment runs."""
