"""Readers, writers and restartable tables. Paths may be on any Hadoop file system."""
