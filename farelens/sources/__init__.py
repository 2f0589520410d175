"""I/O for input tables, CSV logs, JSON state files, versioned tables and scratch storage."""
