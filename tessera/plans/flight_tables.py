"""Flight table maintenance: clean ingest, month refresh and catalog registration.

The clean table is partitioned by ``month``.  A full load replaces it; a re-delivered
batch is written with dynamic partition overwrite and replaces exactly the months it
holds.  Rows whose airport codes are
unknown go to a quarantine table with the same columns instead of being dropped
silently.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import columns as C
from tessera.operators import relational as R
from tessera.session import cut_lineage, output_path
from tessera.sources.tables import load

# Delay-cause columns delivered as text minutes (or the sentinel 'NA').
CAUSE_COLUMNS = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]

# Columns reported by the ingest job (the written table keeps every source column).
INGEST_REPORT_COLUMNS = [
    "flight_id", "fl_date", "month", "carrier", "origin", "dest", "dep_delay", "arr_delay",
    "cancelled", "diverted", "distance", *CAUSE_COLUMNS, "arr_delay_cat",
]


def clean_flights(raw: DataFrame) -> DataFrame:
    """One row per flight_id, cause columns as integers, arrival delay category added."""
    df = raw.dropDuplicates(["flight_id"])
    df = df.select(*[C.sentinel_to_int(c).alias(c) if c in CAUSE_COLUMNS else F.col(c) for c in df.columns])
    return df.withColumn("arr_delay_cat", C.delay_category("arr_delay"))


def split_known_airports(flights: DataFrame, airports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose origin and dest are known airport codes, the other rows).

    The airport list is broadcast only after its row count is checked; the
    flag is one column, so both outputs come from one pass over ``flights``.
    """
    codes = R.broadcast_if_small(airports.select(F.col("iata").alias("_code")).distinct())
    flagged = (
        flights.join(codes.select(F.col("_code").alias("origin"), F.lit(True).alias("_o")), "origin", "left")
        .join(codes.select(F.col("_code").alias("dest"), F.lit(True).alias("_d")), "dest", "left")
        .withColumn("_known", F.col("_o").isNotNull() & F.col("_d").isNotNull())
        .select(*flights.columns, "_known")
    )
    known = flagged.where("_known").drop("_known")
    unknown = flagged.where(~F.col("_known")).drop("_known")
    return known, unknown


def check_same_schema(batch: DataFrame, existing: T.StructType) -> None:
    """Raise ValueError unless ``batch`` has the column names and types of ``existing``."""
    got = [(f.name, f.dataType) for f in batch.schema.fields]
    want = [(f.name, f.dataType) for f in existing.fields]
    if sorted(got, key=lambda x: x[0]) != sorted(want, key=lambda x: x[0]):
        raise ValueError(f"batch schema {got} differs from table schema {want}")


def overwrite_partitions(
    df: DataFrame, path: str, partition_cols: list[str], check_schema: bool = True, spread_by: str | None = "flight_id",
    whole_table: bool = False,
) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    With ``whole_table`` the partitions it does not hold go too.

    When the table already exists and ``check_schema`` is set, a batch whose
    columns or types differ is rejected before anything is written, so the
    table stays as it was.
    """
    spark = df.sparkSession
    if check_schema:
        try:
            existing = spark.read.parquet(path).schema
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            existing = None
        if existing is not None:
            check_same_schema(df, existing)
    # Range-partition on the partition columns plus a spreading key: every task
    # holds a contiguous slice of (mostly) one partition value, so a folder gets
    # a few large files and a big month is still written by many tasks.
    order = [*partition_cols, *([spread_by] if spread_by and spread_by in df.columns else [])]
    (
        df.repartitionByRange(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole_table else "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def ingest_flights(raw: DataFrame, airports: DataFrame, table: str, quarantine: str) -> None:
    """Clean ``raw`` and write it to the month-partitioned ``table`` and ``quarantine``.

    Both tables are replaced as a whole.  The cleaned rows are checkpointed between
    the two writes, so the source is read and deduplicated once.
    """
    known, unknown = split_known_airports(cut_lineage(clean_flights(raw)), airports)
    overwrite_partitions(known, table, ["month"], whole_table=True)
    overwrite_partitions(unknown, quarantine, ["month"], whole_table=True)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def flights_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Clean ingest of the raw flights; returns the clean table as read back."""
    target = target or output_path(spark, "flights_ingest")
    table, quarantine = os.path.join(target, "clean"), os.path.join(target, "quarantine")
    ingest_flights(load(spark, folder, "flights"), load(spark, folder, "airports"), table, quarantine)
    return read_table(spark, table).select(*INGEST_REPORT_COLUMNS)


FLIGHTS_INGEST_SQL = """
WITH f AS (SELECT DISTINCT ON (flight_id) * FROM flights)
SELECT flight_id, fl_date, month, carrier, origin, dest, dep_delay, arr_delay, cancelled, diverted, distance,
""" + ",\n".join(
    f"  CASE WHEN trim({c}) = '' OR upper(trim({c})) = 'NA' THEN NULL ELSE TRY_CAST(trim({c}) AS INTEGER) END AS {c}"
    for c in CAUSE_COLUMNS
) + """,
  CASE WHEN arr_delay < 15 THEN 'None' WHEN arr_delay < 60 THEN 'Slight' ELSE 'Huge' END AS arr_delay_cat
FROM f WHERE origin IN (SELECT iata FROM airports) AND dest IN (SELECT iata FROM airports)
"""


def refresh_months(batch: DataFrame, table: str) -> DataFrame:
    """Replace the months present in ``batch`` inside the clean ``table``; return the table."""
    overwrite_partitions(batch, table, ["month"])
    return read_table(batch.sparkSession, table)


def table_kind(spark: SparkSession, name: str) -> str:
    """'MANAGED' or 'EXTERNAL', as the catalog records it."""
    return spark.catalog.getTable(name).tableType


def register_tables(df: DataFrame, managed: str, external: str, external_path: str) -> DataFrame:
    """Save ``df`` as a managed table and as an external table over ``external_path``.

    Returns (table_name, kind, n_rows) with the row counts read back through the
    catalog.  Then drops both tables and checks the drop rule: the external
    folder must still hold all its rows, the managed table's data must be gone.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {managed}")
    spark.sql(f"DROP TABLE IF EXISTS {external}")
    df.write.mode("overwrite").format("parquet").saveAsTable(managed)
    df.write.mode("overwrite").format("parquet").option("path", external_path).saveAsTable(external)
    rows = [(name, table_kind(spark, name), spark.table(name).count()) for name in (managed, external)]
    managed_location = spark.sql(f"DESCRIBE TABLE EXTENDED {managed}").where("col_name = 'Location'").first()[1]
    spark.sql(f"DROP TABLE {managed}")
    spark.sql(f"DROP TABLE {external}")
    kept = spark.read.parquet(external_path).count()
    if kept != rows[1][2]:
        raise RuntimeError(f"external data lost on drop: {kept} of {rows[1][2]} rows remain")
    try:
        left = spark.read.parquet(managed_location).count()
    except Exception:
        left = 0
    if left:
        raise RuntimeError(f"managed data still readable after drop at {managed_location}")
    return spark.createDataFrame(rows, "table_name string, kind string, n_rows bigint")


def flights_catalog_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Managed and external catalog tables of the deduplicated flights, with their kinds."""
    target = target or output_path(spark, "flights_catalog_tables")
    df = load(spark, folder, "flights").dropDuplicates(["flight_id"])
    return register_tables(df, "flights_managed", "flights_external", os.path.join(target, "external"))
