"""Batch jobs that read folders or tables, write their results and quarantine invalid input."""
