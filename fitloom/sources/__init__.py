"""Readers for tables, raw files and archives, and writers for job outputs."""
