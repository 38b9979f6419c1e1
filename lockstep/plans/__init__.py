"""Batch jobs that compose operators and handle their reads and writes."""
