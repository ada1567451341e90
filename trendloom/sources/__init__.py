"""Readers and writers for input tables, incoming CSV files and persisted tables."""
