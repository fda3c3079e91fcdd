"""tessera: DataFrame operators and jobs for everyday analytics on Spark.

Every operator takes and returns Spark DataFrames (or Columns) and runs on the
cluster; the jobs in :mod:`tessera.plans` bind them to concrete tables.
"""

__all__ = ["session"]
