"""Jobs: each takes a SparkSession and the folder holding the input tables,
loads what it needs and returns the result DataFrame."""
