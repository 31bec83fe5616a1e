"""Readers, writers and stored tables for any file system that Spark supports."""
