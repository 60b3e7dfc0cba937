"""Structured Streaming jobs that incrementally update tables as workbooks land."""
