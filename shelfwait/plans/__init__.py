"""Batch jobs. Each takes a Spark session and a source and returns its result as a DataFrame.

Jobs that write output accept ``output_dir``. If it is omitted, they write to a scratch directory
under ``spark.checkpoint.dir`` that lasts until the application ends.
"""
