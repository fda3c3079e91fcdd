"""Forecasts of each origin's mean arrival delay two days ahead."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import columns as C
from tessera.plans.delay_series import HORIZON, TRAIN_DAYS, WINDOW_SIZE, daily_mean_delay, make_windows_multi
from tessera.session import cut_lineage, output_path
from tessera.sources.tables import load


def forecast_windows(series: DataFrame) -> DataFrame:
    """(origin, start_date, last, features, target) of every window in ``series``.

    The features are delay, share of the year gone and month of each of the window's days.
    """
    days = series.withColumns({"portion_year": C.portion_year("fl_date"), "month": F.month("fl_date").cast("double")})
    values = ["mean_delay", "portion_year", "month"]
    windows = make_windows_multi(days, "origin", "fl_date", values, "mean_delay", WINDOW_SIZE, HORIZON)
    flat = F.flatten(F.transform("inputs", lambda day: F.array(*(day[v] for v in values))))
    return windows.select(
        "origin", F.col("start_fl_date").alias("start_date"), F.element_at("inputs", -1)["mean_delay"].alias("last"),
        array_to_vector(flat).alias("features"), "target",
    )


def daily_delay_forecast(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """True and predicted delay of every window after the first 300 flight dates of the table.

    A ridge regression learns from all windows within those 300 dates.  The model and its mean
    squared errors, with those of repeating the last known day, are written under ``target``.
    A table of at most 300 dates has nothing to forecast.
    """
    target = target or output_path(spark, "daily_delay_forecast")
    flights = load(spark, folder, "flights")
    dates = flights.select("fl_date").where("fl_date is not null").distinct().orderBy("fl_date").limit(TRAIN_DAYS)
    last_day = dates.agg(F.max("fl_date")).first()[0]
    series = cut_lineage(daily_mean_delay(flights))
    early = F.col("fl_date") <= F.lit(last_day)
    train, test = cut_lineage(forecast_windows(series.where(early))), forecast_windows(series.where(~early))

    model = LinearRegression(labelCol="target", regParam=0.1, elasticNetParam=0.0).fit(train)
    model.write().overwrite().save(f"{target}/model")
    scored = cut_lineage(model.transform(test))
    parts = model.transform(train).withColumn("part", F.lit("train")).unionByName(scored.withColumn("part", F.lit("test")))
    errors = parts.groupBy("part").agg(
        F.avg((F.col("prediction") - F.col("target")) ** 2).alias("mse"), F.avg((F.col("last") - F.col("target")) ** 2).alias("mse_of_last_day")
    )
    errors.write.mode("overwrite").parquet(f"{target}/errors")
    return scored.select("origin", "start_date", "target", "prediction")
