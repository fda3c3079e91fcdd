"""Monthly folders of flight files, queried as one catalog table while months are delivered."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage, run_id
from tessera.sources.catalog import cached_view, find_partitions, table_over_folder
from tessera.sources.schemas import FLIGHTS

COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLIGHTS.fields)
PER_MONTH = "SELECT month, count(*) AS n_flights, sum(distance) AS miles FROM {} GROUP BY month"


def flights_per_month(spark: SparkSession, folder: str, deliver: Callable[[], None]) -> DataFrame:
    """Flights and miles of every month in ``folder``, and how many flights it showed before ``deliver`` was called.

    ``folder`` has one subfolder ``month=...`` each; ``deliver`` writes more of them without
    knowing of any table.  Two tables, one with a given schema and one with the files' own,
    and a cached view must all show the same months after it, and dropping them must leave
    the files; else this raises an error.
    """
    given, own, view = (f"flights_{kind}_{run_id()}" for kind in ("given", "own", "view"))
    table_over_folder(spark, given, folder, COLUMNS, ["month"])
    table_over_folder(spark, own, folder)
    try:
        before = cut_lineage(cached_view(spark, view, PER_MONTH.format(given)).select("month", F.col("n_flights").alias("n_before")))
        deliver()
        find_partitions(spark, given, own)
        after = cut_lineage(spark.sql(PER_MONTH.format(given)))
        for other in (spark.sql(PER_MONTH.format(own)), spark.table(view)):
            if after.exceptAll(other.select(*after.columns)).count() or other.count() != after.count():
                raise RuntimeError("the tables over the flight folders differ")
    finally:
        spark.catalog.dropTempView(view)
        spark.sql(f"DROP TABLE {given}")
        spark.sql(f"DROP TABLE {own}")
    kept = spark.read.parquet(folder).count()
    if kept != (after.agg(F.sum("n_flights")).first()[0] or 0):
        raise RuntimeError(f"{kept} flights are left in {folder} after its tables were dropped")
    return after.join(before, "month", "left").select("month", "n_flights", "miles", F.coalesce("n_before", F.lit(0)).alias("n_before"))
