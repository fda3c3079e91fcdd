"""Seeded folds and oversampling: every row placed once, class shares kept."""

from pyspark.sql import functions as F

from tessera.operators import sampling as SM


def test_stratified_folds_balance_each_class(spark):
    # Made-up labelled ids: 900 of one class, 100 of the other.
    df = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1000)], "id long, label int")
    f = SM.stratified_folds(df, "label", "id", 10, seed=4)
    assert f.count() == 1000
    per = f.groupBy("fold", "label").count().collect()
    assert {r["fold"] for r in per} == set(range(10))
    assert all(abs(r["count"] - (90 if r["label"] == 0 else 10)) <= 2 for r in per)


def test_oversample_minority_matches_majority(spark):
    df = spark.createDataFrame([(i, int(i < 30)) for i in range(200)], "id long, label int")
    out = SM.oversample_minority(df, "label", "id", seed=8)
    counts = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts[0] == 170 and abs(counts[1] - 170) <= 15
    assert out.where("label = 0").select(F.countDistinct("id")).first()[0] == 170
    assert out.where("label = 1").select(F.countDistinct("id")).first()[0] == 30
