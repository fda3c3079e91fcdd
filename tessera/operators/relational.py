"""Relational operators built from DataFrame primitives.

Design rules kept throughout:

* grouping uses hash aggregates with map-side partial aggregation, so a hot key
  (one airport with a tenth of the rows, one genre with a third) is combined on
  each executor before the shuffle;
* a side is broadcast only after its row count has been checked against a
  bound (:func:`broadcast_if_small`), otherwise the join shuffles;
* no operator ranks the whole table inside one task: top-n per group is salted
  and two-phase, and a global rank uses range partitions plus offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

# Largest row count broadcast to every executor by :func:`broadcast_if_small`.
DEFAULT_BROADCAST_ROWS = 2_000_000


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` when it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it is cheap even when the
    frame is large; above the bound the frame is returned as is and the join
    falls back to a shuffle join (AQE may still convert it at runtime).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialize_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Store an aggregate once and broadcast it when its checked size allows.

    Used for per-group statistics that are joined back to their detail rows: the
    statistic is computed once, and the detail side is not shuffled when the
    statistic table is small.  The copy belongs to this call alone, so a later call
    reads the source anew.
    """
    cached = cut_lineage(df)
    n = cached.count()
    return F.broadcast(cached) if n <= max_rows else cached


def dedupe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows, or one row per value of ``cols`` (any of the copies)."""
    return df.dropDuplicates(list(cols)) if cols else df.distinct()


def with_group_mean(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str = "group_mean",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Each row with the mean of ``value`` over its group (join form, left outer).

    The statistic is aggregated once and joined back; when the number of groups is
    within ``max_broadcast_rows`` the join is a broadcast join and the detail rows
    are never shuffled.  Null keys keep a null mean (they join nothing).
    """
    stats = df.groupBy(*keys).agg(F.avg(value).alias(name))
    stats = materialize_small(stats, max_broadcast_rows)
    return df.join(stats, on=list(keys), how="left")


def argmax_groups(counts: DataFrame, value: str) -> DataFrame:
    """Rows of ``counts`` whose ``value`` equals the maximum, all ties kept.

    The maximum is a scalar subquery (one global aggregate), not a join.
    """
    top = counts.select(F.max(value)).scalar()
    return counts.where(F.col(value) == top)


def flag_max(counts: DataFrame, value: str, name: str = "is_top") -> DataFrame:
    """Add a boolean column that is true on every row holding the maximum ``value``."""
    top = counts.select(F.max(value)).scalar()
    return counts.withColumn(name, F.col(value) == top)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    salt_by: Sequence[str] | None = None,
    salt_buckets: int = 32,
    pos: str = "pos",
) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` with their 1-based position.

    ``order`` must be a total order (end it with a unique column) for a
    deterministic result.  With ``salt_by`` the ranking runs in two phases: first
    within (group, hash bucket of ``salt_by``), keeping ``n`` per bucket, then
    within the group over at most ``n * salt_buckets`` survivors, so a group
    holding a large share of the rows is spread over many tasks.
    """
    keys = list(keys)
    order_cols = _cols(order)
    if salt_by:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(salt_buckets))
        w1 = Window.partitionBy(*keys, "_salt").orderBy(*order_cols)
        df = (
            df.withColumn("_salt", salt)
            .withColumn("_p1", F.row_number().over(w1))
            .where(F.col("_p1") <= n)
            .drop("_salt", "_p1")
        )
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= n)


def global_rank(df: DataFrame, order: Sequence[str | Column], name: str = "rank") -> DataFrame:
    """1-based consecutive position of every row in ``order`` without a single-task sort.

    Rows are range-partitioned on the sort keys and sorted within partitions; the
    position inside a partition comes from ``monotonically_increasing_id`` and the
    partition's offset from a per-partition count (one row per partition, a
    bounded broadcast).  Range bounds come from a sample that differs from one run
    of a plan to the next, so the partitioned rows are stored once and both the
    counts and the result read that copy.  ``order`` must be a total order.
    """
    order_cols = _cols(order)
    sorted_parts = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = cut_lineage(
        sorted_parts.select(
            "*",
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), on="_pid")
        .withColumn(name, F.col("_off") + local + F.lit(1))
        .drop("_pid", "_mid", "_off")
    )


def pivot_agg(
    df: DataFrame,
    keys: Sequence[str],
    pivot: str,
    values: Sequence,
    agg: Column,
) -> DataFrame:
    """Pivot with the values given up front (no extra job to discover them)."""
    return df.groupBy(*keys).pivot(pivot, list(values)).agg(agg)


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str] | str) -> DataFrame:
    return df.join(other, on=on, how="left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Rows without a match (not null-aware: a null key in ``other`` does not empty the result)."""
    return df.join(other, on=on, how="left_anti")


def only_in(links: DataFrame, entity: str, flag: str) -> DataFrame:
    """Entities all of whose links carry ``flag`` (a boolean column), at least one link.

    Universal quantification as one aggregate: ``bool_and`` over the entity's
    links, combined map-side before the shuffle.
    """
    return (
        links.groupBy(entity)
        .agg(F.bool_and(F.coalesce(F.col(flag), F.lit(False))).alias("_all"))
        .where("_all")
        .select(entity)
    )


def count_distinct_per_key(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Number of distinct ``value`` per ``key``, as distinct pairs then a count.

    Two aggregates instead of ``countDistinct`` so a hot key is combined before the
    shuffle rather than expanded inside one task.
    """
    return df.select(key, value).where(F.col(value).isNotNull()).distinct().groupBy(key).agg(
        F.count(F.lit(1)).alias(name)
    )


def lump_top_n(df: DataFrame, col: str, n: int, other: str, name: str) -> DataFrame:
    """Keep the ``n`` most frequent values of ``col`` (ties by value), others become ``other``.

    The frequency table has one row per distinct value; its top ``n`` are taken by
    a driver-side ``take`` of ``n`` rows (bounded) and applied as an ``isin``.
    """
    freq = df.groupBy(col).count()
    top = [r[0] for r in freq.orderBy(F.desc("count"), F.asc(col)).take(n)]
    return df.withColumn(name, F.when(F.col(col).isin(top), F.col(col)).otherwise(F.lit(other)))
