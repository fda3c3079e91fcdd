"""Registers and boards kept up to date by streams, on changes made up for the tests."""

import datetime
import itertools
from decimal import Decimal

import pytest
from pyspark.sql import Row

from tessera.sources import schemas
from tessera.streaming import case_changes, flights_stream, live_tables
from tessera.streaming.versions import latest, publish


def at(minute):
    return datetime.datetime(2018, 5, 1, 12, minute)


CHANGES = [
    # Two at the same time, the later id first; a repeated delivery; an unknown case; one without amount.
    [(7, 1, 5, "ana", at(1)), (3, 1, -20, "bo", at(1)), (7, 1, 5, "ana", at(1)), (4, 9, 1, "bo", at(2))],
    [(7, 1, 5, "ana", at(1)), (5, 2, 4, "ana", at(3)), (6, 1, None, "ana", at(4)), (8, 1, 100, "cy", at(5))],
    [(9, 3, 8, "cy", at(6)), (10, 1, 1, "cy", at(7))],
]
LOG = {
    (3, 1, "one", 10, -10), (7, 1, "one", -10, -5), (5, 2, "two", None, None), (8, 1, "one", -5, 95), (9, 3, "three", 0, 8), (10, 1, "one", 95, 96),
}


@pytest.fixture
def cases(spark):
    rows = [(1, "one", Decimal(10)), (2, "two", None), (3, "three", Decimal(0))]
    return spark.createDataFrame(rows, "case_id long, case_name string, millions_diverted decimal(12,0)")


def change_rows(spark, rows):
    rows = [(a, b, None if m is None else Decimal(m), by, t) for a, b, m, by, t in rows]
    return spark.createDataFrame(rows, schemas.CASE_CHANGES).coalesce(1)


def amounts(spark, target):
    return {r.case_id: r.millions_diverted for r in latest(spark, f"{target}/register").collect()}


def test_changes_are_applied_once_across_restarts(spark, cases, tmp_path):
    source, target, checkpoint = (str(tmp_path / p) for p in ("in", "out", "state"))
    for part in CHANGES:
        change_rows(spark, part).write.mode("append").parquet(source)
        log = case_changes.run_case_changes(spark, source, cases, target, checkpoint)
    log = case_changes.run_case_changes(spark, source, cases, target, checkpoint)
    assert {(r.change_id, r.case_id, r.case_name, r.old_value, r.new_value) for r in log.collect()} == LOG and log.count() == len(LOG)
    assert {(r.change_id, r.problem) for r in spark.read.parquet(f"{target}/quarantine").collect()} == {(4, "unknown case"), (6, "no amount")}
    assert amounts(spark, target) == {1: 96, 2: None, 3: 8}


def test_a_batch_delivered_again_replaces_itself(spark, cases, tmp_path):
    target = str(tmp_path / "out")
    parts = [change_rows(spark, p).dropDuplicates(["change_id"]) for p in (CHANGES[0], CHANGES[2])]
    for number in (0, 0, 1, 1):
        case_changes.merge_batch(cases, parts[number], number, target)
    assert amounts(spark, target) == {1: -4, 2: None, 3: 8}
    assert spark.read.parquet(f"{target}/log").count() == 4


def test_unfinished_versions_are_not_read(spark, tmp_path):
    folder = str(tmp_path / "table")
    assert latest(spark, folder) is None
    publish(spark.range(3), folder, 1)
    spark.range(9).write.parquet(f"{folder}/rows/2")  # still being written
    assert latest(spark, folder).count() == 3 and latest(spark, folder, before=1) is None


def leg(flight, number, day, minute, delay, hour=10):
    values = dict.fromkeys(schemas.FLIGHTS.names)
    return Row(**values | {
        "flight_id": flight, "carrier": "AA", "flight_num": number, "fl_date": datetime.date(2018, 5, day), "crs_dep_time": hour * 100,
        "arr_delay": delay, "ingested_at": at(minute),
    })


def test_live_board_is_whole_at_every_read(spark, tmp_path):
    source = str(tmp_path / "in")
    parts = [[leg(1, 1, 3, 0, 5.0), leg(2, 2, 3, 0, None)], [leg(3, 1, 2, 1, 7.0), leg(1, 1, 3, 1, 5.0)], [leg(4, 1, 3, 2, 9.0, hour=11), leg(5, 3, 1, 2, 0.0)]]
    whole = [{(1, 1, 5.0), (2, 2, None)}, {(1, 1, 5.0), (2, 2, None)}, {(1, 4, 9.0), (2, 2, None), (3, 5, 0.0)}]
    spark.createDataFrame(parts[0], schemas.FLIGHTS).write.parquet(source)
    query = live_tables.start_flight_board(spark, source, "board_in_test", files_per_trigger=100)
    try:
        for part, expected in itertools.zip_longest(parts[1:], whole):
            query.processAllAvailable()
            assert {(r.flight_num, r.flight_id, r.arr_delay) for r in spark.sql("SELECT * FROM board_in_test").collect()} == expected
            if part:
                spark.createDataFrame(part, schemas.FLIGHTS).write.mode("append").parquet(source)
    finally:
        query.stop()


def test_live_table_that_grows(spark, tmp_path):
    source = str(tmp_path / "in")
    spark.createDataFrame([leg(1, 1, 3, 0, 5.0)], schemas.FLIGHTS).write.parquet(source)
    late = flights_stream.read_flight_stream(spark, source).where("arr_delay > 0").select("flight_id")
    query = live_tables.start_live_table(late, "late_in_test", "append")
    try:
        query.processAllAvailable()
        spark.createDataFrame([leg(2, 1, 3, 0, 6.0), leg(3, 1, 3, 0, -1.0)], schemas.FLIGHTS).write.mode("append").parquet(source)
        query.processAllAvailable()
        assert sorted(r.flight_id for r in spark.table("late_in_test").collect()) == [1, 2]
    finally:
        query.stop()
