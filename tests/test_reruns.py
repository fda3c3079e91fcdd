"""Answers follow the files: reruns, reloads, late records and odd values, on rows made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from test_streaming import _flight, _write
from tessera.operators.relational import global_rank
from tessera.plans import airports, cases, events, flight_tables, flights, routes
from tessera.sources import schemas
from tessera.streaming import flights_stream


@pytest.fixture()
def two_folders(spark, small_dir, tmp_path):
    """The flights, and a copy of them with other delays and destinations."""
    table = spark.read.parquet(f"{small_dir}/flights.parquet")
    changed = table.withColumn("arr_delay", F.col("arr_delay") + F.col("flight_num")).withColumn("dest", F.lower("dest"))
    for name, df in (("a", table), ("b", changed)):
        df.write.parquet(str(tmp_path / name / "flights.parquet"))
    return tmp_path


@pytest.mark.parametrize("job", [flights.below_route_mean, airports.airport_profiles, airports.airport_distances, routes.airport_pagerank])
def test_changed_files_change_the_answer(spark, two_folders, job):
    path = two_folders / "now"
    answers = []
    for name in ("a", "b"):
        path.unlink(missing_ok=True)
        os.symlink(two_folders / name, path)
        spark.catalog.refreshByPath(str(path))
        same = sorted(map(str, job(spark, str(two_folders / name)).collect()))
        assert sorted(map(str, job(spark, str(path)).collect())) == same
        answers.append(same)
    assert answers[0] != answers[1]


def test_every_rank_occurs_once_and_in_order(spark):
    df = spark.range(300_000).select((F.col("id") * 7919 % 300_007).alias("k"), F.repeat(F.lit("x"), 40).alias("t"))
    ranked = global_rank(df, ["k"], "r").selectExpr("count(*) n", "count(distinct r) d", "max(r) top", "corr(r, k) c").first()
    assert (ranked.n, ranked.d, ranked.top) == (300_000,) * 3 and ranked.c > 0.999


def test_full_load_replaces_the_table_and_other_schemas_are_rejected(spark, small_dir, tmp_path):
    raw, known = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("flights", "airports"))
    table, rest = str(tmp_path / "t"), str(tmp_path / "q")
    flight_tables.ingest_flights(raw, known, table, rest)
    assert spark.read.parquet(table).select("month").distinct().count() == 12
    flight_tables.ingest_flights(raw.where("month = 5"), known, table, rest)
    rows = spark.read.parquet(table)
    assert [r.month for r in rows.select("month").distinct().collect()] == [5]
    before = rows.count()
    with pytest.raises(ValueError, match="differs"):
        flight_tables.refresh_months(rows.withColumn("extra", F.lit(1)), table)
    assert spark.read.parquet(table).count() == before


def test_stream_counts_late_records(spark, tmp_path):
    source, target, state = (str(tmp_path / p) for p in ("in", "out", "state"))
    new, old = _flight(1, "AAA", 10.0, 5), _flight(2, "AAA", 20.0, 5)
    old = type(old)(**{**old.asDict(), "ingested_at": old.ingested_at.replace(month=1)})
    for rows in ([new], [old], [old, _flight(3, "AAA", 60.0, 6)]):
        _write(spark, rows, source)
        found = flights_stream.run_hub_dest_delay(spark, source, "HUB", target, state)
    assert [tuple(r) for r in found.collect()] == [("AAA", 30.0, 3)]


def test_mean_of_decimals_is_not_rounded(spark, tmp_path):
    values = spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "case_id long, m int").withColumn("millions_diverted", F.col("m").cast("decimal(12,0)"))
    values.select("case_id", "millions_diverted").write.parquet(str(tmp_path / "cases.parquet"))
    assert cases.cases_below_mean_diverted(spark, str(tmp_path)).select("mean_diverted").first()[0] == pytest.approx(2 / 3, rel=1e-12)


def test_only_valid_json_is_read(spark):
    texts = {'{"k": 1}': 1, ' {"k": 5} ': 5, '{"k": 1} xyz': None, "{'k': 2}": None, '{"k": 3} {"k": 4}': None, '{"k": 1.5}': None, "": None, "[1]": None}
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "props string")
    assert {r.props: r.k for r in events.parse_props(df).collect()} == {**texts, None: None}
