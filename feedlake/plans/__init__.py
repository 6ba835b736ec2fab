"""Named queries and load jobs. Each takes a SparkSession and the folder holding the raw tables."""
