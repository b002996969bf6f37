"""Readers for the input tables and their raw source files."""
