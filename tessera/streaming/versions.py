"""Tables that a stream replaces as a whole, while others read them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish(df: DataFrame, folder: str, version: int, place: str | None = None) -> None:
    """Write ``df`` as ``version`` of the table in ``folder``, and list it there once it is complete.

    ``place`` names the part of the folder that takes it, by default one of its own.  A place
    that is used again loses what it held.
    """
    place = place or str(version)
    df.write.mode("overwrite").parquet(f"{folder}/rows/{place}")
    done = df.sparkSession.createDataFrame([(version, place)], "version long, place string")
    done.coalesce(1).write.mode("append").parquet(f"{folder}/finished")


def latest(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of the table in ``folder``, if any; with ``before`` only lower ones count."""
    try:
        done = spark.read.schema("version long, place string").parquet(f"{folder}/finished")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    place = done.where(F.lit(True) if before is None else F.col("version") < before).agg(F.max_by("place", "version")).first()[0]
    return spark.read.parquet(f"{folder}/rows/{place}") if place else None
