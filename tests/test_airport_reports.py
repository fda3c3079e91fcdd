"""Daily airport reports from batches of flight records made up for the test."""

import datetime

import pytest
from pyspark.sql import Row
from tessera.plans.recommendations import shared_members
from tessera.sources import schemas
from tessera.streaming.airport_reports import issued_reports, late_flights, report_batch


def flight(number, day, arrived, delay=None, cancelled=0):
    at = datetime.datetime(2018, 5, arrived, tzinfo=datetime.timezone.utc)
    values = {"flight_id": number, "origin": "AAA", "fl_date": datetime.date(2018, 5, day), "ingested_at": at, "dep_delay": delay, "cancelled": cancelled}
    return Row(**dict.fromkeys(schemas.FLIGHTS.names) | values)


def test_reports_are_issued_once_when_a_day_closes(spark, tmp_path):
    target = str(tmp_path / "out")
    batches = [
        [flight(1, 1, 2, 4.0), flight(1, 1, 2, 4.0), flight(2, 1, 8, None, 1)],
        [flight(3, 1, 9, 99.0), flight(4, 2, 9, 7.0)],  # the first arrives at the deadline of its day and closes it
        [],
        [flight(5, 9, 30, 1.0), flight(3, 1, 9, 99.0)],
    ]
    first, second = (1, 2, 1, 4.0), (2, 1, 0, 7.0)
    for number, expected in [(0, []), (0, []), (1, [first]), (1, [first]), (2, [first]), (3, [first, second])]:
        report_batch(spark.createDataFrame(batches[number], schemas.FLIGHTS), number, target)
        found = issued_reports(spark, target).collect()
        assert sorted((r.fl_date.day, r.n_flights, r.n_cancelled, r.mean_dep_delay) for r in found) == expected
    assert sorted(r.flight_id for r in late_flights(spark, target).collect()) == [3, 5]


def test_pairs_of_large_groups_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr("tessera.plans.recommendations.SHARE_PRODUCTS", 3)
    rows = [("g", f"p{k:02}") for k in range(20)] + [("h", "p03"), ("h", "p07"), ("i", "p01")]
    found = {(r.one, r.other): r.n_common for r in shared_members(spark.createDataFrame(rows, "who string, what string"), "who", "what").collect()}
    assert len(found) == 190 and found.pop(("p03", "p07")) == 2 and set(found.values()) == {1}
