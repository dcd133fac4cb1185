"""Batch jobs. Each takes ``(spark, data_dir, ...)`` and returns its result as a DataFrame.

Jobs that write output take an ``out_dir``. Rerunning a job with the same ``out_dir`` skips completed
steps. If it is omitted, the job writes to a new directory under ``spark.checkpoint.dir``.
"""
