"""Parsing, editing and searching an article dump."""
