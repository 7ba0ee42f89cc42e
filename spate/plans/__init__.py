"""Batch jobs that read folders, run operators and write their results."""
