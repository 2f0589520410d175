"""Structured Streaming versions of the jobs, which write their results to a `Store`."""
