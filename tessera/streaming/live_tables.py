"""Results of running streams as tables that SQL can query by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.flights_stream import read_flight_stream

LEG = ["flight_id", "fl_date", "crs_dep_time", "origin", "dest", "cancelled", "diverted", "arr_delay"]


def start_live_table(result: DataFrame, name: str, mode: str = "complete", checkpoint: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Keep the streaming ``result`` as the table ``name`` of this session.

    In 'complete' mode every trigger replaces the whole table at once, in 'append' mode it
    adds the new rows; either way a query sees no half of a trigger.  The table lies in the
    memory of Spark's driver, so ``result`` must stay small, such as one row per group.
    With ``available_now`` the stream ends when it has read all there is.
    """
    writer = result.writeStream.format("memory").queryName(name).outputMode(mode)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()


def latest_legs(flights: DataFrame) -> DataFrame:
    """The latest leg of every (carrier, flight_num): by date, scheduled departure, then flight_id.

    Works on tables and streams alike.  Repeated and late records change nothing, as the
    latest leg is a maximum.
    """
    order = F.struct("fl_date", "crs_dep_time", "flight_id")
    return flights.groupBy("carrier", "flight_num").agg(F.max_by(F.struct(*LEG), order).alias("leg")).select("carrier", "flight_num", "leg.*")


def start_flight_board(spark: SparkSession, source: str, name: str = "flight_status_board", files_per_trigger: int = 1, **options) -> StreamingQuery:
    """The latest leg of every flight number as the live table ``name``, from the flight files arriving in ``source``."""
    flights = read_flight_stream(spark, source, files_per_trigger)
    return start_live_table(latest_legs(flights), name, **options)
