"""Readers and writers for text files, directory trees, Parquet tables and versioned tables."""
