"""Batch jobs that read and write stored data. Each is safe to retry after a failure."""
