"""Structured Streaming sources and jobs: the same work as the batch jobs, on unbounded input."""
