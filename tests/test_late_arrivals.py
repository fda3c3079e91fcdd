"""Out-of-fold predictions, term importance, random filling of cases and the airport map."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import airports, cases, late_arrivals


def test_every_flight_is_predicted_once_by_another_folds_model(spark, data_dir):
    out = late_arrivals.delay_out_of_fold(spark, data_dir)
    flights = late_arrivals.late_flights(spark, data_dir, [], ["dep_delay"])
    assert out.select("flight_id", "label").exceptAll(flights).isEmpty() and out.count() == flights.count()
    shares = [r["count"] / out.count() for r in out.groupBy("fold").count().collect()]
    assert len(shares) == 5 and all(0.15 <= s <= 0.25 for s in shares)
    assert out.where("label = prediction").count() >= 0.9 * out.count()


def test_leaving_out_a_term_never_explains_more(spark, small_dir):
    rows = {r["term"]: r for r in late_arrivals.delay_term_importance(spark, small_dir).collect()}
    assert set(rows) == {"none", *late_arrivals.TERMS} and rows["none"]["importance"] == 0
    assert all(r["importance"] >= -1e-5 for r in rows.values())
    assert max(rows.values(), key=lambda r: r["importance"])["term"] == "dep_delay"


@pytest.mark.parametrize("name", ["data_dir", "odd_dir"])
def test_filled_cases_keep_known_values(spark, request, name):
    folder = request.getfixturevalue(name)
    out = cases.case_random_impute(spark, folder)
    known = spark.read.parquet(f"{folder}/cases.parquet").select("case_id", "verdict", "millions_diverted").distinct()
    assert out.count() == known.count()
    assert out.where("verdict is null or millions_diverted is null").count() == 0
    kept = out.where("not verdict_filled").select("case_id", "verdict")
    assert kept.exceptAll(known.where("verdict is not null").select("case_id", "verdict")).isEmpty()
    low, high = known.agg(F.min("millions_diverted"), F.max("millions_diverted")).first()
    assert out.where(~F.col("millions_diverted").between(low, high)).isEmpty()


@pytest.mark.parametrize("name", ["data_dir", "odd_dir"])
def test_airport_map_shares(spark, request, name):
    rows = airports.airport_pca_map(spark, request.getfixturevalue(name)).collect()
    for kind in ("airport", "variable"):
        own = [r for r in rows if r["kind"] == kind]
        assert not own or sum(r["contribution"] or 0 for r in own) == pytest.approx(100) or all(r["dim1"] == 0 for r in own)
    assert all(r["cos2"] is None or -1e-12 <= r["cos2"] <= 1 for r in rows)
    assert all(r["contribution"] is None for r in rows if r["kind"] == "state")
    assert len({(r["kind"], r["name"]) for r in rows}) == len(rows)
