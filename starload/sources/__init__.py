"""Readers and writers for external data sources: files and relational databases."""
