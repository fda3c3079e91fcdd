"""Changes of diverted amounts, applied to the case register as they arrive.

Each micro-batch adds its changes to the amounts that the batch before it left, logs them
with the old and the new value, and writes the register anew.  What a batch writes depends
only on the batch and on what came before, and it always goes to the same places.  A batch
that is delivered again after a failure therefore replaces its own output and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage
from tessera.sources import schemas
from tessera.streaming.versions import latest, publish

AMOUNT = "decimal(22,0)"


def apply_changes(register: DataFrame, changes: DataFrame) -> DataFrame:
    """``changes`` with the case's name and its amount before and after each, in order of receipt.

    A change that can't be applied has a ``problem``: its case is unknown, or it has no amount.
    An amount that is null stays null.
    """
    known = register.select("case_id", "case_name", F.col("millions_diverted").cast(AMOUNT).alias("amount"), F.lit(True).alias("known"))
    joined = changes.join(known, "case_id", "left")
    problem = F.when(F.col("known").isNull(), "unknown case").when(F.col("millions_added").isNull(), "no amount")
    so_far = Window.partitionBy("case_id").orderBy("received_at", "change_id").rowsBetween(Window.unboundedPreceding, 0)
    new = (F.col("amount") + F.sum("millions_added").over(so_far)).cast(AMOUNT)
    return joined.withColumns({"problem": problem, "new_value": new}).withColumn("old_value", (F.col("new_value") - F.col("millions_added")).cast(AMOUNT))


def merge_batch(cases: DataFrame, batch: DataFrame, number: int, target: str) -> None:
    """Apply the changes in ``batch``, the ``number``-th from 0, to the register in ``target``, which starts as ``cases``."""
    before = latest(batch.sparkSession, f"{target}/register", before=number)
    register = cases if before is None else before
    applied = cut_lineage(apply_changes(register, batch))
    columns = ["change_id", "case_id", "case_name", "old_value", "new_value", F.col("received_at").alias("changed_at"), "changed_by"]
    applied.where("problem is null").select(*columns).write.mode("overwrite").parquet(f"{target}/log/batch={number}")
    applied.where("problem is not null").select(*batch.columns, "problem").write.mode("overwrite").parquet(f"{target}/quarantine/batch={number}")
    last = applied.where("problem is null").groupBy("case_id").agg(F.max_by("new_value", F.struct("received_at", "change_id")).alias("last"), F.lit(True).alias("changed"))
    amount = F.when(F.col("changed"), F.col("last")).otherwise(F.col("millions_diverted").cast(AMOUNT))
    updated = register.join(last, "case_id", "left").withColumn("millions_diverted", amount).select(*register.columns)
    # The register takes turns between two places, so the one before stays readable.
    publish(updated, f"{target}/register", number, place=str(number % 2))


def run_case_changes(spark: SparkSession, source: str, cases: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Apply every change now in ``source``, resuming from ``checkpoint``, and return the log of all applied ones.

    ``source`` holds files that arrive in the order in which the changes were received.
    ``target`` gets the ``log``, the ``quarantine`` and the ``register``, which
    :func:`tessera.streaming.versions.latest` reads.  Repeated deliveries of a change_id
    count once, however late they come.
    """
    changes = spark.readStream.schema(schemas.CASE_CHANGES).option("maxFilesPerTrigger", 1).parquet(source).dropDuplicates(["change_id"])
    writer = changes.writeStream.foreachBatch(lambda batch, number: merge_batch(cases, batch, number, target))
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.parquet(f"{target}/log").drop("batch")
