"""Batch jobs that validate input, apply transformations and write to the given paths."""
