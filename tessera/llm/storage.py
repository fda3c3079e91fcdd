"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import checkpoint_dir, run_id


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read from there.

    Unlike a checkpoint the copy is compressed, and later steps read only the columns they
    use.  The files stay until the folder is emptied, as the result may be read at any time.
    """
    return _written(df, f"{checkpoint_dir(df.sparkSession)}/stored-{run_id()}")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that one step of a job stores and deletes once nothing reads them any more."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.tables = spark, f"{checkpoint_dir(spark)}/scratch-{run_id()}", 0

    def stored(self, df: DataFrame) -> DataFrame:
        """Like :func:`stored`, until :meth:`delete`."""
        self.tables += 1
        return _written(df, f"{self.folder}/{self.tables}")

    def delete(self) -> None:
        """Delete the tables.  What was derived from them must be stored or checkpointed by now."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
