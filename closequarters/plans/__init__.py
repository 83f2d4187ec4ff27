"""Named queries. Each takes a SparkSession, a directory of input tables and optional settings."""
