"""Batch jobs that modify stored data. All are safe to rerun."""
