"""Delay forecasts and the import of case files."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.plans.case_files import import_case_file
from tessera.plans.delay_forecasts import daily_delay_forecast


def test_forecast_beats_repeating_the_last_day(spark, data_dir, tmp_path):
    out = daily_delay_forecast(spark, data_dir, str(tmp_path))
    errors = {r["part"]: r for r in spark.read.parquet(f"{tmp_path}/errors").collect()}
    assert errors["test"]["mse"] < errors["test"]["mse_of_last_day"]
    assert out.count() == out.select("origin", "start_date").distinct().count() > 0
    days = spark.read.parquet(f"{data_dir}/flights.parquet").select("fl_date").distinct().orderBy("fl_date").collect()
    assert out.agg(F.min("start_date")).first()[0] >= days[300][0]


def test_case_files_keep_every_field(spark, tmp_path):
    # Cases made up for the test.
    folder = tmp_path / "in"
    folder.mkdir()
    head = "case_name;judge_id;description;millions_diverted;discovered_by;discovered_on;verdict\n"
    (folder / "a.csv").write_bytes((head + 'Caña;J1;"a;b ""c""\nd";12;3;2018-01-02;" x "\n;"";;;;;\n').encode("latin-1"))
    (folder / "b.csv").write_bytes((head + "Last;J2; y ;0;;;\n").encode("latin-1"))
    rows = import_case_file(spark, str(folder), str(tmp_path / "out")).orderBy("case_key").collect()
    assert [tuple(r) for r in rows] == [
        (1, "Caña", "J1", 'a;b "c"\nd', Decimal(12), 3, datetime.date(2018, 1, 2), " x "),
        (2, None, "", None, None, None, None, None),
        (3, "Last", "J2", " y ", Decimal(0), None, None, None),
    ]
