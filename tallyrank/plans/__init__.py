"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that wrap a job write to scratch space. Call the job directly to keep its output.
"""
