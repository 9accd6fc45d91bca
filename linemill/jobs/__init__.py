"""Batch jobs that take paths or DataFrames and write their results to storage.

A job fails if its output already exists and commits its own output atomically, so a failed job is safe to
rerun. Jobs that maintain a table add a new version to it instead.
"""
