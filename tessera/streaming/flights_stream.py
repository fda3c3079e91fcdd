"""Streaming mean arrival delay per destination for flights leaving one airport.

The same transformation runs on a batch DataFrame and on a stream
(:func:`dest_delay_means`), so the live table can be checked against the batch
answer.  On the stream, repeated deliveries are removed by flight_id.  Records may
arrive in any order and any time late, so the state keeps every id of this origin;
use the RocksDB state store where that outgrows memory.  The per-destination
aggregate is emitted in full on each trigger (complete mode) and written by
``foreachBatch`` as a new version beside the older ones.  Readers take the latest that is
finished, so they always see a whole result.
Offsets and state live in the checkpoint folder; a restart resumes from it
without reading a file twice.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources import schemas
from tessera.streaming.versions import latest, publish


def most_frequent_origin(flights: DataFrame) -> str | None:
    """The origin code with the most (distinct) flights; ties to the smaller code."""
    top = (
        flights.select("flight_id", "origin").dropDuplicates(["flight_id"])
        .groupBy("origin").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "origin").first()
    )
    return top["origin"] if top else None


def dest_delay_means(flights: DataFrame, origin: str) -> DataFrame:
    """(dest, avg_delay, n) over non-null arrival delays of flights leaving ``origin``.

    Works on batch and streaming input alike; on a stream the caller removes
    repeated deliveries first (see :func:`unique_arrivals`).
    """
    f = flights.where((F.col("origin") == F.lit(origin)) & F.col("arr_delay").isNotNull())
    return f.groupBy("dest").agg(F.avg("arr_delay").alias("avg_delay"), F.count(F.lit(1)).alias("n"))


def unique_arrivals(stream: DataFrame) -> DataFrame:
    """Stream rows with repeated deliveries of a flight_id removed, however late they come."""
    return stream.dropDuplicates(["flight_id"])


def read_flight_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Flight records arriving as parquet files in ``source``, with the fixed flight schema."""
    return (
        spark.readStream.schema(schemas.FLIGHTS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )


def start_hub_dest_delay(
    spark: SparkSession,
    source: str,
    origin: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the per-destination delay stream for ``origin``, writing the full table to ``target``."""
    stream = read_flight_stream(spark, source, files_per_trigger)
    # Only the needed columns enter the dedupe state.
    stream = stream.select("flight_id", "origin", "dest", "arr_delay").where(
        F.col("origin") == F.lit(origin)
    )
    result = dest_delay_means(unique_arrivals(stream), origin)

    writer = result.writeStream.outputMode("complete").foreachBatch(lambda batch, _: publish(batch, target, time.time_ns()))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_hub_dest_delay(
    spark: SparkSession, source: str, origin: str, target: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    """Process every file now in ``source`` (resuming from ``checkpoint``) and return the table."""
    query = start_hub_dest_delay(spark, source, origin, target, checkpoint, files_per_trigger=files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return latest(spark, target)
