"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data folder is never modified. A query that runs a job creates a new warehouse under
``spark.checkpoint.dir``, seeded with the folder's tables, and returns what the job wrote.

Some results are backed by intermediate files. Pass those queries a ``scratch`` and close it after
consuming the result; otherwise they create their own, which has to be left in place.
"""
