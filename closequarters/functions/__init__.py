"""Column expressions: cell parsing, time, geometry and vessel attributes."""
