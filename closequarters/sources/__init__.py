"""I/O for input tables, daily CSV files, scratch space and persisted results."""
