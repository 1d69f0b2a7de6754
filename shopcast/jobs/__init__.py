"""Ready-to-run jobs: each takes a SparkSession and the folder holding the shop's Parquet
feeds, applies the standard dates and returns its result as a DataFrame.

Jobs that write output put it under the session's shared checkpoint folder
(`spark.checkpoint.dir`).
"""
