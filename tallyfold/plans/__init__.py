"""Spark jobs. Each takes a SparkSession and the census data directory, and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under the cluster's
``spark.checkpoint.dir``. The ``.sql`` file named after a job is an independent DuckDB reference
implementation, and the tests compare the two results.
"""
