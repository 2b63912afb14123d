"""Batch jobs. Each takes ``(spark, data_dir, store_dir=None, ...)`` and returns a DataFrame.

``data_dir`` holds the delivered input tables and is read-only. ``store_dir`` holds job output;
if it is omitted, the job writes to a new folder under ``spark.checkpoint.dir``.
"""
