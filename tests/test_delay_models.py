"""Least squares, stepwise search and the stratified split against direct computations."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import sampling as SM


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_stratified_split_keeps_share_per_class(spark):
    # Made-up rows: three classes of very different sizes, including a tiny one.
    rows = [(i, 0) for i in range(20000)] + [(20000 + i, 1) for i in range(3000)] + [(30000 + i, 2) for i in range(50)]
    df = spark.createDataFrame(rows, "id long, label int")
    split = SM.stratified_split(df, "label", "id", 0.8, seed=3)
    shares = {r["label"]: r["s"] for r in split.groupBy("label").agg(F.avg((F.col("part") == "train").cast("double")).alias("s")).collect()}
    assert abs(shares[0] - 0.8) < 0.002 and abs(shares[1] - 0.8) < 0.005 and abs(shares[2] - 0.8) < 0.05
    assert split.count() == len(rows)
    again = SM.stratified_split(df.repartition(7), "label", "id", 0.8, seed=3)
    assert split.exceptAll(again).count() == 0


def _yj(x, lam):
    pos, neg = x >= 0, x < 0
    out = np.empty_like(x)
    out[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
    out[neg] = -np.log1p(-x[neg]) if abs(lam - 2) < 1e-12 else -((1 - x[neg]) ** (2 - lam) - 1) / (2 - lam)
    return out
