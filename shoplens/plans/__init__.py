"""End-to-end batch jobs. Each takes a SparkSession and the folder holding the
tables (``<folder>/<table>.parquet``) and returns a DataFrame; jobs whose
purpose is to land a table also write it and return what they wrote."""
