"""Readers for the input tables, and writers for tables, files and intermediate results."""
