"""Seeded sampling and splitting that do not depend on partitioning.

Draws come from a hash of a row key and a seed, so a row gets the same draw
however the data is partitioned and whichever executor recomputes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import broadcast_if_small

# Relative rank accuracy of the per-class cut points (1 / accuracy of the rank).
CUT_ACCURACY = 1_000_000


def uniform_draw(key: str | Column | Sequence[str | Column], seed: int) -> Column:
    """A uniform number in [0, 1) fixed by the key value(s) and ``seed``."""
    keys = [key] if isinstance(key, (str, Column)) else list(key)
    h = F.xxhash64(*[F.col(k) if isinstance(k, str) else k for k in keys], F.lit(seed))
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def stratified_split(df: DataFrame, label: str, key: str, train_share: float, seed: int) -> DataFrame:
    """``df`` with ``part`` = 'train' or 'test', keeping ``train_share`` within every class.

    Each row gets a seeded draw; per class the cut is the ``train_share``
    quantile of the draws (an aggregate with map-side combine, one small row per
    class), and rows at or below it go to training.  Unlike an independent coin
    per row, the share then holds per class up to the quantile's rank accuracy.
    """
    d = df.withColumn("_u", uniform_draw(key, seed))
    cuts = d.groupBy(label).agg(F.percentile_approx("_u", train_share, CUT_ACCURACY).alias("_cut"))
    cuts = broadcast_if_small(cuts)
    return d.join(cuts, label, "left").select(
        *df.columns, F.when(F.col("_u") <= F.col("_cut"), F.lit("train")).otherwise(F.lit("test")).alias("part")
    )


def random_split_column(df: DataFrame, key: str, train_share: float, seed: int) -> DataFrame:
    """``df`` with ``part`` from an independent seeded draw per row (no stratification)."""
    return df.withColumn("part", F.when(uniform_draw(key, seed) < train_share, "train").otherwise("test"))


def stratified_folds(df: DataFrame, label: str, key: str, k: int, seed: int, name: str = "fold") -> DataFrame:
    """``df`` with a fold number 0..k-1 holding about 1/k of every class.

    Per class the k-quantiles of the seeded draws are the fold boundaries
    (one small aggregate row per class), so every fold gets its share of each
    class without ranking a class inside one task.
    """
    d = df.withColumn("_u", uniform_draw(key, seed))
    probs = [i / k for i in range(1, k)]
    cuts = d.groupBy(label).agg(F.percentile_approx("_u", probs, CUT_ACCURACY).alias("_cuts"))
    d = d.join(broadcast_if_small(cuts), label, "left")
    fold = F.size(F.filter(F.col("_cuts"), lambda c: F.col("_u") > c))
    return d.select(*df.columns, fold.cast("int").alias(name))


def oversample_minority(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    """Rows of every smaller class repeated until each class about matches the largest.

    A row of a class with ratio r = largest / class size is kept floor(r) times
    plus once more with probability r - floor(r) (seeded by its key), all as
    a per-row expansion without a shuffle.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    largest = max(counts.values())
    times = F.lit(1)
    for value, n in counts.items():
        ratio = largest / n
        whole, part = int(ratio), ratio - int(ratio)
        extra = F.when(uniform_draw(key, seed) < F.lit(part), 1).otherwise(0)
        times = F.when(F.col(label) == F.lit(value), F.lit(whole) + extra).otherwise(times)
    copies = F.filter(F.sequence(F.lit(0), times), lambda j: j >= 1)
    return df.withColumn("_copy", F.explode(copies)).drop("_copy")
