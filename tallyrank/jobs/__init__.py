"""End-to-end jobs that run operators and write the results to caller-specified directories."""
