"""Predefined queries. Each takes a SparkSession and a dataset directory, and returns a DataFrame.

A dataset is a directory with one `<table>.parquet` for each of the tables in `inputs.TABLES` that a query
needs. Queries that persist output write it to a new directory under `spark.checkpoint.dir`; to choose the
output path, call the underlying job directly.
"""
