"""End-to-end queries and jobs. Each takes a SparkSession and a data directory and returns a DataFrame."""
