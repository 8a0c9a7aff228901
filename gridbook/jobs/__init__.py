"""Batch jobs that read inputs, apply operators and write tables. Each is safe to rerun after a failure."""
