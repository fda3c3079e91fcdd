"""Import of the case register from the delimited text it is delivered as."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import global_rank
from tessera.session import output_path
from tessera.sources.tables import read_delimited

DELIVERED = (
    "case_name string, judge_id string, description string, millions_diverted decimal(12,0), "
    "discovered_by int, discovered_on date, verdict string"
)


def import_case_file(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """The cases in the text at ``path``, numbered from 1 in delivered order by ``case_key``.

    ``path`` is one file or a folder of files that follow each other by name, in Latin-1 with a
    header line and ';' between fields.  The keyed table is written to ``target`` and read back.
    """
    target = target or output_path(spark, "case_file_import", "cases")
    lines = read_delimited(spark, path, DELIVERED)
    # Rows of one file are read in order by one task, so their ids grow along the file.
    placed = lines.select("*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_row"))
    keyed = global_rank(placed, ["_file", "_row"], "case_key")
    keyed.select(F.col("case_key").cast("long"), *lines.columns).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
