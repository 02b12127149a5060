"""Word frequencies and link rankings for large text collections, on PySpark."""
