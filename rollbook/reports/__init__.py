"""Read-only warehouse reports. Each takes a SparkSession and a data directory."""
