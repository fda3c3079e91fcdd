"""Minutes of delay by cause, for each carrier and month and with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import columns as C
from tessera.plans.flights import unique_flights

CAUSES = ["carrier", "weather", "nas", "security", "late_aircraft"]


def delay_cause_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, explained flights and minutes of each cause per (carrier, month).

    A null month stands for all months, a null carrier for all carriers.  ``main_cause`` is the
    cause with the most minutes, the first listed on ties, and null where no cause has any.
    The subtotals are summed from the carriers' months, not from the flights again.
    """
    flights = unique_flights(spark, folder, ["carrier", "month", *(f"{c}_delay" for c in CAUSES)])
    flights = flights.select("carrier", "month", *(C.sentinel_to_int(f"{c}_delay").cast("long").alias(f"{c}_minutes") for c in CAUSES))
    minutes = [f"{c}_minutes" for c in CAUSES]
    explained = F.count(F.coalesce(*minutes)).alias("n_explained")
    months = flights.groupBy("carrier", "month").agg(F.count("*").alias("n_flights"), explained, *(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in minutes))
    report = months.cube("carrier", "month").agg(*(F.sum(c).alias(c) for c in ["n_flights", "n_explained", *minutes]))
    most = F.greatest(*minutes)
    first = F.coalesce(*(F.when(F.col(m) == most, F.lit(c)) for c, m in zip(CAUSES, minutes, strict=True)))
    return report.withColumn("main_cause", F.when(most > 0, first))


DELAY_CAUSE_REPORT_SQL = """
WITH f AS (SELECT DISTINCT flight_id, carrier, month, try_cast(carrier_delay AS BIGINT) AS c, try_cast(weather_delay AS BIGINT) AS w,
  try_cast(nas_delay AS BIGINT) AS n, try_cast(security_delay AS BIGINT) AS s, try_cast(late_aircraft_delay AS BIGINT) AS l FROM flights),
g AS (SELECT carrier, month, count(*) AS n_flights, count(coalesce(c, w, n, s, l)) AS n_explained, coalesce(sum(c), 0)::BIGINT AS c,
  coalesce(sum(w), 0)::BIGINT AS w, coalesce(sum(n), 0)::BIGINT AS n, coalesce(sum(s), 0)::BIGINT AS s, coalesce(sum(l), 0)::BIGINT AS l
  FROM f GROUP BY CUBE (carrier, month))
SELECT *, CASE greatest(c, w, n, s, l, 0) WHEN 0 THEN NULL WHEN c THEN 'carrier' WHEN w THEN 'weather' WHEN n THEN 'nas'
  WHEN s THEN 'security' ELSE 'late_aircraft' END AS main_cause FROM g
"""
