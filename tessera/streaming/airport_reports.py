"""Daily reports of departures per airport, issued once when a day's records are complete.

Records of a day may arrive until the deadline, seven days after the day ends.  The stream's
clock is the latest time of arrival read so far; when it passes the deadline, the day is
closed and its report is appended.  Records that arrive later are kept in a table of their own.

Every batch writes to folders named by its number, so a batch that is delivered again after a
failure replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.streaming.flights_stream import read_flight_stream

DAYS_OPEN = 8
COLUMNS = "flight_id long, origin string, cancelled int, dep_delay double, fl_date date"
REPORT = "origin string, fl_date date, n_flights long, n_cancelled long, mean_dep_delay double"


def _deadline(day: str) -> Column:
    """When reports about ``day`` close: 00:00 UTC, in microseconds since 1970."""
    return (F.unix_date(day) + DAYS_OPEN).cast("long") * 86_400_000_000


def report_batch(flights: DataFrame, number: int, target: str) -> None:
    """File the arrived ``flights`` by day and issue the reports of the days that they close."""
    spark = flights.sparkSession
    flights.agg(F.max(F.unix_micros("ingested_at")).alias("at")).write.mode("overwrite").parquet(f"{target}/clock/batch={number}")
    clock = spark.read.schema("at long, batch long").parquet(f"{target}/clock")
    before, now = clock.agg(F.max(F.when(F.col("batch") < number, F.col("at"))), F.max(F.when(F.col("batch") <= number, F.col("at")))).first()
    still_open = F.lit(True) if before is None else _deadline("fl_date") > F.lit(before)
    in_time = (F.unix_micros("ingested_at") < _deadline("fl_date")) & still_open
    names = ["flight_id", "origin", "cancelled", "dep_delay", "fl_date"]
    flights.where(in_time).select(*names).write.mode("overwrite").partitionBy("fl_date").parquet(f"{target}/arrived/batch={number}")
    flights.where(~in_time).write.mode("overwrite").parquet(f"{target}/too_late/batch={number}")

    closed = still_open & (_deadline("fl_date") <= F.lit(now))
    arrived = spark.read.schema(f"{COLUMNS}, batch long").parquet(f"{target}/arrived").where(closed & (F.col("batch") <= number))
    report = arrived.drop("batch").distinct().groupBy("origin", "fl_date").agg(
        F.count("*").alias("n_flights"), F.count(F.when(F.col("cancelled") == 1, 1)).alias("n_cancelled"), F.avg("dep_delay").alias("mean_dep_delay")
    )
    # One row per airport and day: a single file, which readers see whole or not at all.
    report.repartition(1).write.mode("overwrite").parquet(f"{target}/report/batch={number}")


def issued_reports(spark: SparkSession, target: str) -> DataFrame:
    """(origin, fl_date, n_flights, n_cancelled, mean_dep_delay) of every day closed so far."""
    return spark.read.schema(f"{REPORT}, batch long").parquet(f"{target}/report").drop("batch")


def late_flights(spark: SparkSession, target: str) -> DataFrame:
    """The flights that arrived after their day's deadline and count in no report."""
    return spark.read.option("basePath", f"{target}/too_late").parquet(f"{target}/too_late").drop("batch").distinct()


def run_airport_reports(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """Read every flight file now in ``source``, in the order of arrival, and return all reports issued."""
    writer = read_flight_stream(spark, source, files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
    query = writer.foreachBatch(lambda batch, number: report_batch(batch, number, target)).trigger(availableNow=True).start()
    query.awaitTermination()
    return issued_reports(spark, target)
