"""Counting and search operators for a corpus of text lines."""
