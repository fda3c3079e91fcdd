"""Small operators: user functions, labelled text reader, keys, dependencies, pseudo R squared, hashing."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions import udfs
from tessera.operators import quality as Q
from tessera.sources.tables import read_labelled_texts


def test_udf_forms_agree_with_built_ins(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, None), (-1.5, 4.0)], "a double, b double")
    plus = udfs.scalar_udf(lambda a, b: a + b, "double")
    got = df.select(
        plus("a", "b").alias("u"), udfs.combine("sum")(F.col("a"), F.col("b")).alias("c"),
        udfs.combine_vectorised("product")(F.col("a"), F.col("b")).alias("v"),
        udfs.combine("product")(F.col("a"), F.col("b")).alias("p"),
    ).collect()
    assert [r["u"] for r in got] == [r["c"] for r in got] == [3.0, None, 2.5]
    assert [r["v"] for r in got][0::2] == [r["p"] for r in got][0::2] == [2.0, -6.0]
    with pytest.raises(ValueError):
        udfs.combine("mean")


def test_read_labelled_texts(spark, tmp_path):
    # Made-up labels and texts, one file per record, one record without a file.
    (tmp_path / "labels.tsv").write_text("id\tlabel\na1\tpos\nb2\tneg\nc3\tpos\n")
    texts = tmp_path / "texts"
    texts.mkdir()
    (texts / "a1.txt").write_text("first line\nsecond line")
    (texts / "b2.txt").write_text("only line")
    got = {r["id"]: (r["label"], r["text"]) for r in read_labelled_texts(
        spark, str(tmp_path / "labels.tsv"), str(texts)).collect()}
    assert got == {"a1": ("pos", "first line second line"), "b2": ("neg", "only line"), "c3": ("pos", None)}


def test_surrogate_key_and_dependencies(spark):
    df = spark.createDataFrame(
        [("x", "p", 1), ("x", "p", 2), ("y", "q", 3), ("z", "q", 4), ("z", "q", 5)], "a string, b string, c int"
    )
    keys = Q.surrogate_key(df.repartition(3), ["c"], "k").orderBy("c").select("k").collect()
    assert [r["k"] for r in keys] == [1, 2, 3, 4, 5]
    deps = {(r["determinant"], r["dependent"]) for r in Q.attribute_dependencies(df, ["a", "b", "c"]).where("determines").collect()}
    assert deps == {("a", "b"), ("c", "a"), ("c", "b")}


@pytest.mark.parametrize("drop,expected", [
    (None, ["c_a", "c_b", "c_c"]), ("first", ["c_b", "c_c"]), ("if_binary", ["c_a", "c_b", "c_c"]), ("b", ["c_a", "c_c"]),
])
def test_one_hot_drop_variants(spark, drop, expected):
    df = spark.createDataFrame([("a",), ("b",), ("c",), (None,), ("a",)], "c string")
    out = Q.one_hot(df, "c", drop)
    assert out.columns[1:] == expected
    rows = out.collect()
    assert all(sum(r[x] for x in expected) == (1 if r["c"] in [e[2:] for e in expected] else 0) for r in rows)


def test_one_hot_binary_drops_first(spark):
    df = spark.createDataFrame([("no",), ("yes",)], "c string")
    assert Q.one_hot(df, "c", "if_binary").columns == ["c", "c_yes"]


def test_random_imputation_follows_the_observed_distribution(spark):
    # Made-up rows: 'a' three times as common as 'b'; numbers uniform on 0..100; every fifth value missing.
    rows = [(i, None if i % 5 == 0 else ("a" if i % 4 else "b"), None if i % 5 == 0 else float(i % 101))
            for i in range(20000)]
    df = spark.createDataFrame(rows, "id long, cat string, x double")
    filled = Q.impute_random(Q.impute_random(df, "cat", "id", 3, categorical=True), "x", "id", 4)
    assert filled.where("cat IS NULL OR x IS NULL").count() == 0
    new = filled.join(df.where("cat IS NULL").select("id"), "id")
    share_a = new.where("cat = 'a'").count() / new.count()
    assert abs(share_a - 0.75) < 0.03
    lo, hi, mean = new.agg(F.min("x"), F.max("x"), F.avg("x")).first()
    assert lo >= 0 and hi <= 100 and abs(mean - 50) < 2.5
    kept = filled.join(df.where("cat IS NOT NULL").select("id", F.col("cat").alias("c0")), "id")
    assert kept.where("cat != c0").count() == 0
