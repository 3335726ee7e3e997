"""Batch jobs that read from the lake, transform, and write back to it."""
