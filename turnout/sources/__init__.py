"""Readers and writers for input tables, workbooks, delimited text and persisted state."""
