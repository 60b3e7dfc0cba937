"""Readers and writers for input tables, scratch tables, atomically updated stores and package directories."""
