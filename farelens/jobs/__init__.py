"""Batch jobs that maintain tables in a `Store`. Each is safe to rerun after an interruption at any point."""
