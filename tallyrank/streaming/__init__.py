"""Structured Streaming jobs that incrementally update counts and logs as files arrive."""
