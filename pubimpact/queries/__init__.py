"""Predefined queries that run each job and study on a directory of Parquet tables.

Each function takes `(spark, data_dir)` and returns a DataFrame. Jobs that produce files write them
to a new scratch directory and return the written data.
"""
