"""Cross products, searches and scores of the interaction models against direct least squares."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import delay_interactions as DI


@pytest.fixture(scope="module")
def flights(spark):
    draw = np.random.default_rng(3)
    rows = []
    for k in range(900):
        carrier, month, day = "ABC"[draw.integers(3)], int(draw.integers(1, 4)), int(draw.integers(1, 4))
        dep, taxi, distance = (float(x) for x in draw.normal([5, 15, 800], [20, 4, 300]))
        late = dep * (1.5 if carrier == "B" else 1) + taxi + 5 * (month == 2) + float(draw.normal(0, 3))
        rows.append((k, carrier, month, day, dep, taxi, distance, late))
    return rows, spark.createDataFrame(rows, "flight_id long, carrier string, month int, day_of_week int, dep_delay double, taxi_out double, distance double, arr_delay double")


def design(rows, terms):
    def inputs(part):
        own = [r[1 + DI.MAIN.index(part)] for r in rows]
        if part in DI.NUMBERS:
            return [np.array(own)]
        return [np.array([v == level for v in own], float) for level in sorted(set(own))[1:]]

    columns = [np.ones(len(rows))]
    for term in terms:
        parts = [inputs(p) for p in term.split(":")]
        columns += parts[0] if len(parts) == 1 else [a * b for a in parts[0] for b in parts[1]]
    return np.column_stack(columns)


def test_fits_from_sums_equal_fits_on_rows(flights):
    rows, df = flights
    sums, block = DI.CrossProducts(df), {r[0]: r[1] for r in df.select("flight_id", F.floor(DI.uniform_draw("flight_id", DI.SEED) * DI.BLOCKS)).collect()}
    train, test = ([r for r in rows if (block[r[0]] in DI.TRAINING) == side] for side in (True, False))
    for terms in (["dep_delay"], DI.TERMS, ["carrier", "month", "carrier:month", "dep_delay", "carrier:dep_delay"]):
        found, residual, rank = sums.fit(terms, DI.TRAINING)
        x, y = design(train, terms), np.array([r[7] for r in train])
        solved, _, direct_rank, _ = np.linalg.lstsq(x, y, rcond=None)
        assert rank == direct_rank and residual == pytest.approx(((y - x @ solved) ** 2).sum(), rel=1e-6)
        y = np.array([r[7] for r in test])
        left = ((y - design(test, terms) @ solved) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert sums.r2(found, set(range(DI.BLOCKS)) - set(DI.TRAINING)) == pytest.approx(1 - left, rel=1e-6)


def test_interactions_stay_beside_their_parts(flights):
    sums = DI.CrossProducts(flights[1])
    n = sums.blocks[:, 0, 0].sum()

    def score(terms):
        _, residual, rank = sums.fit(terms, range(DI.BLOCKS))
        return n * math.log(residual / n) + rank * math.log(n)

    for direction in ("forward", "backward", "both"):
        chosen = set(DI.stepwise_terms(direction, score))
        assert {"carrier", "month", "dep_delay", "taxi_out", "carrier:dep_delay"} <= chosen
        assert all(set(t.split(":")) <= chosen for t in chosen)
    assert DI.stepwise_terms("forward", lambda terms: 0) == []
