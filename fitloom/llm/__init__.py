"""Operators that turn a text corpus into training data for language models.

Each module implements one operator, and `jobs` applies them to the stored tables. Unless documented otherwise,
an operator keeps all rows including duplicates, treats null text as empty, passes other columns through, and
overwrites any input column with the same name as one of its output columns.
"""
