"""Structured Streaming versions of the batch jobs, with fault-tolerant output."""
