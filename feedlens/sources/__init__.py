"""Readers for tables, text files and landing directories, and parsers for their line formats."""
