"""Data-quality operators: key and reference audits, cascading deletes, audited
updates, outlier rules, imputation and association measures.

Spark does not enforce primary, unique or foreign keys, so the audits find their
breaches with aggregates and anti joins; every audit returns rows shaped
``(check, table_name, column_name, bad_value, n)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ["check", "table_name", "column_name", "bad_value", "n"]


def _as_text(cols: Sequence[str]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def _shape(df: DataFrame, check: str, table: str, column: str) -> DataFrame:
    return df.select(
        F.lit(check).alias("check"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col("bad_value").cast("string").alias("bad_value"), F.col("n").cast("long").alias("n"),
    )


def audit_duplicate_keys(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Key values (all parts present) carried by more than one row."""
    present = df
    for c in key:
        present = present.where(F.col(c).isNotNull())
    dup = present.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return _shape(dup.withColumn("bad_value", _as_text(key)), "duplicate_key", table, "|".join(key))


def audit_null_keys(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Rows with a null in a key part, one row per part that has any."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in key])
    parts = [
        _shape(counts.select(F.lit(None).cast("string").alias("bad_value"), F.col(c).alias("n")), "null_key", table, c)
        for c in key
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n") > 0)


def audit_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values of a UNIQUE column carried by more than one row."""
    dup = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return _shape(dup.withColumnRenamed(column, "bad_value"), "unique_breach", table, column)


def audit_references(child: DataFrame, table: str, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Foreign-key values of ``child`` with no parent row (nulls are not breaches)."""
    keys = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    orphans = (
        child.where(F.col(fk).isNotNull())
        .join(keys, fk, "left_anti")
        .groupBy(fk).agg(F.count(F.lit(1)).alias("n"))
    )
    return _shape(orphans.withColumnRenamed(fk, "bad_value"), "orphan_reference", table, fk)


def cascade_delete(
    parent: DataFrame,
    pk: str,
    doomed: DataFrame,
    children: dict[str, tuple[DataFrame, str]],
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove ``doomed`` keys from ``parent`` and every dependent row of ``children``.

    ``children`` maps a name to (frame, foreign-key column).  Deletion is an anti
    join on the key set, so it is not null-aware: rows whose key is null or absent
    from the parent stay.
    """
    keys = doomed.select(F.col(pk)).distinct()
    kept_parent = parent.join(keys, pk, "left_anti")
    kept = {}
    for name, (frame, fk) in children.items():
        kept[name] = frame.join(keys.withColumnRenamed(pk, fk), fk, "left_anti")
    return kept_parent, kept


def update_with_audit(
    df: DataFrame,
    cond: Column,
    column: str,
    new_value: Column,
    carried: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Apply ``column = new_value`` where ``cond`` holds and log each change.

    Returns the updated frame and the audit rows: the carried columns, old and
    new value, time of the run and the running user.
    """
    updated = df.withColumn(column, F.when(cond, new_value).otherwise(F.col(column)))
    audit = df.where(cond).select(
        *carried,
        F.col(column).alias("old_value"),
        new_value.alias("new_value"),
        F.current_timestamp().alias("changed_at"),
        F.current_user().alias("changed_by"),
    )
    return updated, audit


# --------------------------------------------------------------------------- outliers

def robust_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, dict[str, float | None]]:
    """Per column: mean, sample sd, skew (m3 / s^3), median, scaled MAD, quartiles.

    Two aggregate passes produce one row each; only those rows reach the driver.
    Quantiles are exact (``percentile``, linear interpolation).
    """
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).alias(f"n__{c}"), F.avg(c).alias(f"mean__{c}"), F.stddev_samp(c).alias(f"sd__{c}"),
            F.skewness(c).alias(f"skp__{c}"), F.percentile(c, [0.25, 0.5, 0.75]).alias(f"q__{c}"),
        ]
    first = df.agg(*aggs).first()
    stats: dict[str, dict[str, float | None]] = {}
    for c in cols:
        n = first[f"n__{c}"]
        q = first[f"q__{c}"] or [None, None, None]
        sd = first[f"sd__{c}"]
        skp = first[f"skp__{c}"]
        skew = None
        if skp is not None and n and n > 1 and sd:
            skew = skp * ((n - 1) / n) ** 1.5
        stats[c] = {"n": n, "mean": first[f"mean__{c}"], "sd": sd, "skew": skew,
                    "q1": q[0], "median": q[1], "q3": q[2]}
    mad_row = df.agg(*[
        F.percentile(F.abs(F.col(c) - F.lit(stats[c]["median"])), 0.5).alias(c) for c in cols
    ]).first()
    for c in cols:
        m = mad_row[c]
        stats[c]["mad"] = None if m is None else 1.4826 * m
    return stats


def outlier_flag(c: str, s: dict[str, float | None], z: float = 3.0, mad_k: float = 8.0, iqr_k: float = 3.0) -> Column:
    """True where both rules agree that the value is extreme.

    Rule one: |z| > ``z`` when |skew| < 1, else |x - median| / MAD > ``mad_k``
    (written without division, so a zero MAD flags every value off the median).
    Rule two: outside [Q1 - k IQR, Q3 + k IQR].
    """
    x = F.col(c)
    if s["n"] in (None, 0) or s["q1"] is None:
        return F.lit(False)
    iqr = s["q3"] - s["q1"]
    fence = (x < F.lit(s["q1"] - iqr_k * iqr)) | (x > F.lit(s["q3"] + iqr_k * iqr))
    skew = s["skew"]
    if skew is not None and abs(skew) < 1:
        sd = s["sd"] or 0.0
        spread = F.abs(x - F.lit(s["mean"])) > F.lit(z * sd)
    else:
        spread = F.abs(x - F.lit(s["median"])) > F.lit(mad_k * (s["mad"] or 0.0))
    return F.coalesce(spread & fence, F.lit(False))


def outliers_to_null(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Set values flagged by :func:`outlier_flag` to null; also return counts per column."""
    stats = robust_stats(df, cols)
    flags = {c: outlier_flag(c, stats[c]) for c in cols}
    cleaned = df.select(*[
        F.when(flags[c], F.lit(None).cast(dict(df.dtypes)[c])).otherwise(F.col(c)).alias(c) if c in flags else F.col(c)
        for c in df.columns
    ])
    counts = df.agg(*[F.count(F.when(flags[c], 1)).alias(c) for c in cols])
    counts = counts.unpivot([], list(cols), "column_name", "n_outliers")
    return cleaned, counts


def drop_outliers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows that no column flags as an outlier."""
    stats = robust_stats(df, cols)
    keep = F.lit(True)
    for c in cols:
        keep = keep & ~outlier_flag(c, stats[c])
    return df.where(keep)


# --------------------------------------------------------------------------- association

def cramers_v_table(counts: DataFrame, attribute: str, value: str, target: str, n_col: str = "n") -> DataFrame:
    """Cramér's V per attribute from a long contingency table.

    ``counts`` holds (attribute, value, target, n).  chi2 = n * (sum O^2 / (r_i c_j) - 1)
    over observed cells; V = sqrt(chi2 / (n * (min(r, c) - 1))).  Everything runs as
    aggregates and joins over the (small) contingency table.
    """
    rows = counts.groupBy(attribute, value).agg(F.sum(n_col).alias("_r"))
    cols = counts.groupBy(attribute, target).agg(F.sum(n_col).alias("_c"))
    cells = counts.join(rows, [attribute, value]).join(cols, [attribute, target])
    per = cells.groupBy(attribute).agg(
        F.sum(F.col(n_col) * F.col(n_col) / (F.col("_r") * F.col("_c"))).alias("_s"),
        F.sum(n_col).alias("_n"),
        F.count_distinct(value).alias("_nr"),
        F.count_distinct(target).alias("_nc"),
    )
    k = F.least("_nr", "_nc") - 1
    chi2 = F.col("_n") * (F.col("_s") - 1)
    v = F.when(k > 0, F.sqrt(F.greatest(chi2, F.lit(0.0)) / (F.col("_n") * k)))
    return per.select(F.col(attribute), v.alias("cramers_v"))


# --------------------------------------------------------------------------- keys and dependencies

def surrogate_key(df: DataFrame, order: Sequence[str], name: str = "id") -> DataFrame:
    """A consecutive 1-based key in ``order`` (end it with a unique column), without a one-task sort."""
    from tessera.operators.relational import global_rank

    return global_rank(df, order, name)


def attribute_dependencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """How far each of ``cols`` determines each other one, one row per ordered pair.

    Over the rows where both are present: ``n_values`` distinct values of the determinant,
    ``n_broken`` of them with more than one value of the dependent, and ``determines`` if
    there are values and none is broken.  The smallest and largest dependent value per
    determinant value tell this, so only one row per value is shuffled.
    """
    parts = []
    for a in cols:
        others = [b for b in cols if b != a]
        bounds = [F.struct(F.min(b).alias("low"), F.max(b).alias("high")).alias(b) for b in others]
        counts = [
            F.struct(F.lit(b).alias("dependent"), F.count(F.col(b)["low"]).alias("n_values"),
                     F.count_if(F.col(b)["low"] != F.col(b)["high"]).alias("n_broken"))
            for b in others
        ]
        per = df.where(F.col(a).isNotNull()).groupBy(F.col(a).alias("_value")).agg(*bounds)
        parts.append(per.agg(F.array(*counts).alias("_pairs")).select(F.lit(a).alias("determinant"), F.inline("_pairs")))
    return reduce(DataFrame.unionAll, parts).withColumn("determines", F.expr("n_values > 0 and n_broken = 0"))


# --------------------------------------------------------------------------- encoding

def one_hot(df: DataFrame, col: str, drop: str | None = None, prefix: str | None = None) -> DataFrame:
    """0/1 indicator columns ``<prefix>_<level>`` for the levels of ``col`` (sorted; null gets none).

    ``drop``: None keeps every level, 'first' drops the first level,
    'if_binary' drops the first level only when there are two, and any other
    value drops that named level.  One column per level suits categories with few
    levels; for many, the sparse vectors of ``pyspark.ml``'s OneHotEncoder need less room.
    """
    prefix = prefix or col
    levels_df = df.select(col).where(F.col(col).isNotNull()).distinct()
    levels = sorted(r[0] for r in levels_df.collect())
    if drop == "first" or (drop == "if_binary" and len(levels) == 2):
        levels = levels[1:]
    elif drop not in (None, "first", "if_binary"):
        levels = [v for v in levels if v != drop]
    return df.select("*", *[
        F.when(F.col(col) == F.lit(v), 1).otherwise(0).alias(f"{prefix}_{v}") for v in levels
    ])


# --------------------------------------------------------------------------- random imputation

# Quantile grid of the inverse distribution used for numeric random imputation.
RANDOM_IMPUTE_STEPS = 100


def impute_random(df: DataFrame, col: str, key: str, seed: int, categorical: bool = False) -> DataFrame:
    """Missing values of ``col`` drawn from its observed distribution, seeded by a hash of ``key``.

    A missing category takes the value of a random row that has one, so each value comes
    with its frequency however many there are.  Numbers come from the inverse of the
    distribution given by its percentiles on a grid of :data:`RANDOM_IMPUTE_STEPS`, linearly
    interpolated between the smallest and the largest.  Present values are unchanged; a
    column without any stays as it is.  ``key`` is unique.
    """
    from tessera.operators.relational import global_rank
    from tessera.operators.sampling import uniform_draw

    u = uniform_draw(key, seed)
    present, missing = df.where(F.col(col).isNotNull()), df.where(F.col(col).isNull())
    if categorical:
        donors = global_rank(present.select(F.col(key).alias("_key"), F.col(col).alias("_drawn")), ["_key"], "_at")
        placed = missing.withColumn("_at", F.floor(u * donors.count()) + 1)
        drawn = placed.join(donors.select("_at", "_drawn"), "_at", "left")
        return present.unionByName(drawn.withColumn(col, F.col("_drawn")).select(df.columns))
    probs = [i / RANDOM_IMPUTE_STEPS for i in range(RANDOM_IMPUTE_STEPS + 1)]
    qs = present.agg(F.percentile_approx(col, probs, 100_000)).first()[0]
    if qs is None:
        return df
    grid = F.array(*[F.lit(float(q)) for q in qs])
    pos = u * RANDOM_IMPUTE_STEPS
    idx = F.floor(pos).cast("int")
    lo, hi = F.get(grid, idx), F.get(grid, idx + 1)
    fill = lo + (pos - idx) * (hi - lo)
    return df.withColumn(col, F.coalesce(F.col(col), fill.cast(dict(df.dtypes)[col])))
