"""Readers and writers for input tables, CSV files and published tables."""
