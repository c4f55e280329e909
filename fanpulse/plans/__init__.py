"""End-to-end jobs that take paths, run operators and maintain tables."""
