"""Spark SQL expression builders.

The builders take and return SQL strings. This keeps business rules readable as SQL and costs one JVM call per
expression. ``Column`` operators cost several calls each, which adds up to seconds on a plan as large as the monthly close.
"""
