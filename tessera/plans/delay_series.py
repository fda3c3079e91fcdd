"""Daily arrival delay series per origin airport, shaped for forecasting models.

The series holds, for each origin, the mean of the non-null arrival delays of
each flight date (missing days are absent).  Windows and splits run as window
functions partitioned by origin: a partition holds one row per day of that
origin's series, however many flights the airport has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import columns as C
from tessera.sources.tables import load

# Inputs per training window and steps from the window's last value to the target.
WINDOW_SIZE = 5
HORIZON = 2
# Days of each origin's series that go to the training part.
TRAIN_DAYS = 300


def daily_mean_delay(flights: DataFrame) -> DataFrame:
    """(origin, fl_date, mean_delay) over flights with an arrival delay, copies counted once.

    Copies are removed by flight_id (a near-unique key, so that shuffle is
    even); the daily mean is then a grouped aggregate combined map-side, so a
    day at a busy airport is summed on every executor before its shuffle.
    """
    f = flights.select("origin", "fl_date", "flight_id", "arr_delay").where(F.col("arr_delay").isNotNull())
    f = f.dropDuplicates(["flight_id"])
    return f.groupBy("origin", "fl_date").agg(F.avg("arr_delay").alias("mean_delay"))


def make_windows(series: DataFrame, key: str, order: str, value: str, size: int, horizon: int) -> DataFrame:
    """Sliding windows per ``key``: ``size`` values and the value ``horizon`` steps after.

    One row per start position with a complete window and target (a series of
    n values gives n - size - horizon + 1 rows).  Returns (key, start ``order``,
    inputs, target).
    """
    w = Window.partitionBy(key).orderBy(order)
    return (
        series.select(
            key,
            F.col(order).alias(f"start_{order}"),
            F.collect_list(value).over(w.rowsBetween(0, size - 1)).alias("inputs"),
            F.lead(value, size + horizon - 1).over(w).alias("target"),
        )
        .where(F.col("target").isNotNull() & (F.size("inputs") == size))
    )


def daily_delay_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Five-day windows of each origin's daily mean delay with the value two days on."""
    series = daily_mean_delay(load(spark, folder, "flights"))
    return make_windows(series, "origin", "fl_date", "mean_delay", WINDOW_SIZE, HORIZON).select(
        "origin", F.col("start_fl_date").alias("start_date"), "inputs", "target"
    )


DAILY_DELAY_WINDOWS_SQL = f"""
WITH f AS (SELECT DISTINCT flight_id, origin, fl_date, arr_delay FROM flights WHERE arr_delay IS NOT NULL),
s AS (SELECT origin, fl_date, avg(arr_delay) AS mean_delay FROM f GROUP BY origin, fl_date),
w AS (SELECT origin, fl_date AS start_date,
  list(mean_delay) OVER (PARTITION BY origin ORDER BY fl_date ROWS BETWEEN CURRENT ROW AND {WINDOW_SIZE - 1} FOLLOWING) AS inputs,
  lead(mean_delay, {WINDOW_SIZE + HORIZON - 1}) OVER (PARTITION BY origin ORDER BY fl_date) AS target
  FROM s)
SELECT * FROM w WHERE target IS NOT NULL
"""


def chrono_split(series: DataFrame, key: str, order: str, n_train: int) -> DataFrame:
    """``series`` with ``part`` = 'train' for each key's first ``n_train`` rows, else 'test'."""
    pos = F.row_number().over(Window.partitionBy(key).orderBy(order))
    return series.withColumn("part", F.when(pos <= n_train, F.lit("train")).otherwise(F.lit("test")))


def daily_delay_chrono_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each origin's daily series split by date into training days and later test days."""
    series = daily_mean_delay(load(spark, folder, "flights"))
    return chrono_split(series, "origin", "fl_date", TRAIN_DAYS).select(
        "origin", "fl_date", "mean_delay",
        C.portion_year("fl_date").alias("portion_year"), F.month("fl_date").alias("month"), "part",
    )


DAILY_DELAY_CHRONO_SPLIT_SQL = f"""
WITH f AS (SELECT DISTINCT flight_id, origin, fl_date, arr_delay FROM flights WHERE arr_delay IS NOT NULL),
s AS (SELECT origin, fl_date, avg(arr_delay) AS mean_delay FROM f GROUP BY origin, fl_date)
SELECT origin, fl_date, mean_delay, dayofyear(fl_date) / 365.0 AS portion_year, month(fl_date) AS month,
  CASE WHEN row_number() OVER (PARTITION BY origin ORDER BY fl_date) <= {TRAIN_DAYS} THEN 'train' ELSE 'test' END AS part
FROM s
"""


def make_windows_multi(
    series: DataFrame, key: str, order: str, values: list[str], target: str, size: int, horizon: int
) -> DataFrame:
    """Multivariate windows per ``key``: ``size`` rows of ``values`` and ``target`` ``horizon`` steps on.

    Like :func:`make_windows`, but each input step is a struct of several
    measures and the target is its own column.  Returns (key, start ``order``,
    inputs array<struct>, target).
    """
    w = Window.partitionBy(key).orderBy(order)
    step = F.struct(*[F.col(v) for v in values])
    return (
        series.select(
            key,
            F.col(order).alias(f"start_{order}"),
            F.collect_list(step).over(w.rowsBetween(0, size - 1)).alias("inputs"),
            F.lead(target, size + horizon - 1).over(w).alias("target"),
            F.count(F.lit(1)).over(w.rowsBetween(0, Window.unboundedFollowing)).alias("_left"),
        )
        .where((F.col("_left") >= size + horizon) & (F.size("inputs") == size))
        .drop("_left")
    )
