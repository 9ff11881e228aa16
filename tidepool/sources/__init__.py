"""Readers for topic dumps, delimited sensor text and checkpoint files."""
