"""Readers and writers: text files, Parquet tables, reports and scratch space."""
