"""End-to-end jobs. Each job takes a Spark session and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns its result as a DataFrame."""
