"""Batch jobs that chain operators and write the results. Every job is safe to rerun."""
