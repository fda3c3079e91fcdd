"""Flight analyses: route statistics, pivots, lookups and feature preparation.

Every job reads the raw ``flights`` table from a folder, removes repeated
deliveries (copies share ``flight_id`` and are identical) and works on the
columns it needs only, so the parquet scan reads just those columns.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import columns as C
from tessera.operators import quality as Q
from tessera.operators import relational as R
from tessera.sources.tables import load

# Departure time bucket bounds (hhmm): night, morning, afternoon, evening, late.
DEP_TIME_SPLITS = [-1.0, 600.0, 1200.0, 1800.0, 2200.0, 2500.0]


def unique_flights(spark: SparkSession, folder: str, cols: list[str] | None = None) -> DataFrame:
    """Flights with repeated deliveries removed, restricted to ``cols`` (plus flight_id).

    Deliveries of one flight are identical, so distinct rows are distinct flights; unlike
    picking one row per id, this needs no sort.
    """
    df = load(spark, folder, "flights")
    if cols:
        keep = ["flight_id"] + [c for c in cols if c != "flight_id"]
        df = df.select(*keep)
    return df.distinct()


# --------------------------------------------------------------------------- route statistics

def route_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean arrival delay (3 decimals) and flight count per route, worst first."""
    f = unique_flights(spark, folder, ["origin", "dest", "arr_delay"])
    return (
        f.groupBy("origin", "dest")
        .agg(F.round(F.avg("arr_delay"), 3).alias("mean_delay"), F.count(F.lit(1)).alias("n_flights"))
        .orderBy(F.desc_nulls_last("mean_delay"))
    )


ROUTE_DELAY_STATS_SQL = """
WITH f AS (SELECT DISTINCT flight_id, origin, dest, arr_delay FROM flights)
SELECT origin, dest, round(avg(arr_delay), 3) AS mean_delay, count(*) AS n_flights
FROM f GROUP BY origin, dest ORDER BY mean_delay DESC NULLS LAST
"""


def below_route_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight with its route's mean arrival delay and whether it is strictly below it."""
    f = unique_flights(spark, folder, ["origin", "dest", "arr_delay"])
    joined = R.with_group_mean(f, ["origin", "dest"], "arr_delay", name="route_mean")
    return joined.select(
        "flight_id", "origin", "dest", "arr_delay", "route_mean",
        (F.col("arr_delay") < F.col("route_mean")).alias("below_mean"),
    )


BELOW_ROUTE_MEAN_SQL = """
WITH f AS (SELECT DISTINCT flight_id, origin, dest, arr_delay FROM flights),
m AS (SELECT origin, dest, avg(arr_delay) AS route_mean FROM f GROUP BY origin, dest)
SELECT f.flight_id, f.origin, f.dest, f.arr_delay, m.route_mean, f.arr_delay < m.route_mean AS below_mean
FROM f LEFT JOIN m ON f.origin = m.origin AND f.dest = m.dest
"""


def route_delay_category_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per delay category and route, one column per category (missing is null)."""
    f = unique_flights(spark, folder, ["origin", "dest", "arr_delay"]).where(F.col("arr_delay").isNotNull())
    f = f.withColumn("cat", C.delay_category("arr_delay"))
    return R.pivot_agg(f, ["origin", "dest"], "cat", ["Slight", "None", "Huge"], F.count(F.lit(1)))


ROUTE_DELAY_CATEGORY_PIVOT_SQL = """
WITH f AS (SELECT DISTINCT flight_id, origin, dest, arr_delay FROM flights WHERE arr_delay IS NOT NULL)
SELECT origin, dest,
  nullif(count(*) FILTER (WHERE arr_delay >= 15 AND arr_delay < 60), 0) AS "Slight",
  nullif(count(*) FILTER (WHERE arr_delay < 15), 0) AS "None",
  nullif(count(*) FILTER (WHERE arr_delay >= 60), 0) AS "Huge"
FROM f GROUP BY origin, dest
"""


def route_weekday_delay_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Mean arrival delay per route and weekday, one column per day number 1..7."""
    f = unique_flights(spark, folder, ["origin", "dest", "day_of_week", "arr_delay"])
    return R.pivot_agg(f, ["origin", "dest"], "day_of_week", list(range(1, 8)), F.avg("arr_delay"))


ROUTE_WEEKDAY_DELAY_PIVOT_SQL = """
WITH f AS (SELECT DISTINCT flight_id, origin, dest, day_of_week, arr_delay FROM flights)
SELECT origin, dest,
""" + ",\n".join(
    f'  avg(arr_delay) FILTER (WHERE day_of_week = {d}) AS "{d}"' for d in range(1, 8)
) + """
FROM f GROUP BY origin, dest
"""


def worst_delay_date_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """Largest arrival delay per route and the latest date that had it.

    ``max(struct(delay, date))`` ranks a null delay lowest, so a route whose delays
    are all null gets its latest date; ties on the delay take the latest date.
    """
    f = unique_flights(spark, folder, ["origin", "dest", "arr_delay", "fl_date"])
    best = F.max(F.struct("arr_delay", "fl_date")).alias("s")
    return f.groupBy("origin", "dest").agg(best).select(
        "origin", "dest", F.col("s.arr_delay").alias("max_arr_delay"), F.col("s.fl_date").alias("worst_date")
    )


WORST_DELAY_DATE_PER_ROUTE_SQL = """
WITH f AS (SELECT DISTINCT flight_id, origin, dest, arr_delay, fl_date FROM flights),
m AS (SELECT origin, dest, max(arr_delay) AS max_arr_delay FROM f GROUP BY origin, dest)
SELECT m.origin, m.dest, m.max_arr_delay,
  (SELECT max(fl_date) FROM f WHERE f.origin = m.origin AND f.dest = m.dest
     AND (f.arr_delay = m.max_arr_delay OR m.max_arr_delay IS NULL)) AS worst_date
FROM m
"""


def dest_delay_categories_list(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted list (with repeats) and set of delay categories per route, and the first one.

    The lists are rebuilt from per-category counts, so no raw rows are collected
    into one group: each route's counts are combined map-side and the arrays are
    expanded only at the end.
    """
    f = unique_flights(spark, folder, ["origin", "dest", "arr_delay"]).withColumn(
        "cat", C.delay_category("arr_delay")
    )
    order = ["Huge", "None", "Slight"]  # ascending string order of the categories
    counts = f.groupBy("origin", "dest").agg(
        *[F.count(F.when(F.col("cat") == c, 1)).alias(f"n_{c}") for c in order]
    )
    categories = F.flatten(F.array(*[F.array_repeat(F.lit(c), F.col(f"n_{c}").cast("int")) for c in order]))
    distinct = F.filter(
        F.array(*[F.when(F.col(f"n_{c}") > 0, F.lit(c)) for c in order]), lambda x: x.isNotNull()
    )
    return counts.select(
        "origin", "dest",
        categories.alias("categories"),
        distinct.alias("distinct_categories"),
        distinct[0].alias("first_category"),
    )


DEST_DELAY_CATEGORIES_LIST_SQL = """
WITH f AS (SELECT DISTINCT flight_id, origin, dest, arr_delay FROM flights),
c AS (SELECT origin, dest, CASE WHEN arr_delay < 15 THEN 'None' WHEN arr_delay < 60 THEN 'Slight' ELSE 'Huge' END AS cat FROM f)
SELECT origin, dest, list_sort(list(cat)) AS categories, list_sort(list(DISTINCT cat)) AS distinct_categories,
  list_sort(list(cat))[1] AS first_category
FROM c GROUP BY origin, dest
"""


def airport_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight with the name and opening year of its origin airport (left join)."""
    f = unique_flights(spark, folder, ["origin"])
    airports = load(spark, folder, "airports").select(
        F.col("iata").alias("origin"),
        F.col("airport_name").alias("origin_name"),
        F.col("opened_year").alias("origin_opened"),
    )
    return f.join(R.broadcast_if_small(airports), on="origin", how="left").select(
        "flight_id", "origin", "origin_name", "origin_opened"
    )


AIRPORT_NAME_LOOKUP_SQL = """
WITH f AS (SELECT DISTINCT flight_id, origin FROM flights)
SELECT f.flight_id, f.origin, a.airport_name AS origin_name, a.opened_year AS origin_opened
FROM f LEFT JOIN airports a ON a.iata = f.origin
"""


def weekday_distance_km(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday as an English name and distance in kilometres."""
    f = unique_flights(spark, folder, ["day_of_week", "distance"])
    return f.select("flight_id", C.weekday_name("day_of_week").alias("weekday"), C.miles_to_km("distance").alias("distance_km"))


WEEKDAY_DISTANCE_KM_SQL = """
WITH f AS (SELECT DISTINCT flight_id, day_of_week, distance FROM flights)
SELECT flight_id,
  (['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'])[day_of_week] AS weekday,
  distance * 1.6 AS distance_km
FROM f
"""


def carrier_lump_top2(spark: SparkSession, folder: str) -> DataFrame:
    """Two most frequent carriers kept, others 'resto'; tail-number flag; capped leg issues."""
    f = unique_flights(spark, folder, ["carrier", "tail_num", "cancelled", "diverted"])
    f = R.lump_top_n(f, "carrier", 2, "resto", "carrier_group")
    return f.select(
        "flight_id", "carrier_group",
        C.presence_flag("tail_num").alias("has_tail"),
        C.cap(F.col("cancelled") + F.col("diverted"), 1).alias("legs_issue"),
    )


CARRIER_LUMP_TOP2_SQL = """
WITH f AS (SELECT DISTINCT flight_id, carrier, tail_num, cancelled, diverted FROM flights),
top AS (SELECT carrier FROM (SELECT carrier, count(*) AS n FROM f GROUP BY carrier) ORDER BY n DESC, carrier LIMIT 2)
SELECT flight_id,
  CASE WHEN carrier IN (SELECT carrier FROM top) THEN carrier ELSE 'resto' END AS carrier_group,
  CASE WHEN tail_num IS NOT NULL AND tail_num <> '' THEN 1 ELSE 0 END AS has_tail,
  least(cancelled + diverted, 1) AS legs_issue
FROM f
"""


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight n / (k * n_c) per delay class so every class carries equal total weight."""
    f = unique_flights(spark, folder, ["arr_delay"]).where(F.col("arr_delay").isNotNull())
    counts = f.groupBy(C.delay_class("arr_delay").alias("class")).agg(F.count(F.lit(1)).alias("n_c"))
    totals = counts.select(F.sum("n_c").alias("n"), F.count(F.lit(1)).alias("k")).first()
    n, k = totals["n"], totals["k"]
    return counts.select("class", "n_c", (F.lit(float(n)) / (F.lit(k) * F.col("n_c"))).alias("weight"))


BALANCED_CLASS_WEIGHTS_SQL = """
WITH f AS (SELECT DISTINCT flight_id, arr_delay FROM flights WHERE arr_delay IS NOT NULL),
c AS (SELECT CASE WHEN arr_delay < 15 THEN 0 WHEN arr_delay < 60 THEN 1 ELSE 2 END AS class, count(*) AS n_c FROM f GROUP BY 1)
SELECT class, n_c, (SELECT sum(n_c) FROM c) / ((SELECT count(*) FROM c) * n_c) AS weight FROM c
"""


# --------------------------------------------------------------------------- column audits

def _is_missing(name: str, dtype: str):
    c = F.col(name)
    if dtype == "string":
        return c.isNull() | (c == "NA") | (c == "")
    return c.isNull()


def flight_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column over all delivered rows; 'NA' and '' count for text columns."""
    f = load(spark, folder, "flights")
    aggs = [F.count(F.when(_is_missing(n, t), 1)).alias(n) for n, t in f.dtypes]
    wide = f.agg(F.count(F.lit(1)).alias("__n_rows"), *aggs)
    names = [n for n, _ in f.dtypes]
    return wide.unpivot("__n_rows", names, "column_name", "n_null").select(
        "column_name", "n_null", F.col("__n_rows").alias("n_rows")
    )


def flight_null_counts_sql(columns: list[tuple[str, str]]) -> str:
    parts = []
    for n, t in columns:
        cond = f"{n} IS NULL" + (f" OR {n} = 'NA' OR {n} = ''" if t == "string" else "")
        parts.append(f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {cond}) AS n_null, count(*) AS n_rows FROM flights")
    return "\nUNION ALL\n".join(parts)


def _as_key(name: str, dtype: str):
    """The value as text for distinct counting; -0.0 folds into 0.0 as grouping does."""
    c = F.col(name)
    if dtype in ("double", "float"):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def flight_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null values of every column in one pass, and the same plus one for a null.

    Every row is unpivoted to narrow (column, value-as-text) pairs, the pairs are
    deduplicated by an aggregate that combines map-side, and the survivors are
    counted per column: two narrow shuffles instead of one expansion of every
    row into a wide slot per column.
    """
    f = load(spark, folder, "flights")
    names = [n for n, _ in f.dtypes]
    pairs = f.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), _as_key(n, t).alias("v")) for i, (n, t) in enumerate(f.dtypes)
    ])).alias("p")).select("p.i", "p.v")
    distinct = pairs.distinct()
    counts = distinct.groupBy("i").agg(
        F.count("v").alias("n_distinct"), F.max(F.col("v").isNull().cast("int")).alias("_z")
    )
    label = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("i") + 1)
    return counts.select(
        label.alias("column_name"), "n_distinct", (F.col("n_distinct") + F.col("_z")).alias("n_distinct_with_null")
    )


def flight_distinct_counts_sql(columns: list[tuple[str, str]]) -> str:
    parts = [
        f"SELECT '{n}' AS column_name, count(DISTINCT {n}) AS n_distinct, "
        f"count(DISTINCT {n}) + max(CASE WHEN {n} IS NULL THEN 1 ELSE 0 END) AS n_distinct_with_null FROM flights"
        for n, _ in columns
    ]
    return "\nUNION ALL\n".join(parts)


# --------------------------------------------------------------------------- imputation, encoding

IMPUTE_MEDIAN_COLUMNS = ["dep_delay", "arr_delay", "taxi_out"]


def flight_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Delays filled with the exact column median (4 decimals), tail numbers with the mode."""
    f = unique_flights(spark, folder, IMPUTE_MEDIAN_COLUMNS + ["tail_num"])
    medians = f.agg(*[F.round(F.percentile(c, 0.5), 4).alias(c) for c in IMPUTE_MEDIAN_COLUMNS]).first()
    tail = F.col("tail_num")
    mode_row = (
        f.where(tail.isNotNull() & (tail != ""))
        .groupBy("tail_num").count()
        .orderBy(F.desc("count"), F.asc("tail_num"))
        .take(1)
    )
    mode = mode_row[0]["tail_num"] if mode_row else None
    out = [F.col("flight_id")]
    for c in IMPUTE_MEDIAN_COLUMNS:
        out.append(F.coalesce(F.col(c), F.lit(medians[c])).alias(c))
    out.append(F.when(tail.isNull() | (tail == ""), F.lit(mode)).otherwise(tail).alias("tail_num"))
    return f.select(*out)


FLIGHT_IMPUTE_SQL = """
WITH f AS (SELECT DISTINCT flight_id, dep_delay, arr_delay, taxi_out, tail_num FROM flights),
m AS (SELECT round(quantile_cont(dep_delay, 0.5), 4) AS md, round(quantile_cont(arr_delay, 0.5), 4) AS ma,
             round(quantile_cont(taxi_out, 0.5), 4) AS mt FROM f),
t AS (SELECT tail_num FROM f WHERE tail_num IS NOT NULL AND tail_num <> '' GROUP BY tail_num ORDER BY count(*) DESC, tail_num LIMIT 1)
SELECT flight_id, coalesce(dep_delay, m.md) AS dep_delay, coalesce(arr_delay, m.ma) AS arr_delay,
  coalesce(taxi_out, m.mt) AS taxi_out,
  CASE WHEN tail_num IS NULL OR tail_num = '' THEN (SELECT tail_num FROM t) ELSE tail_num END AS tail_num
FROM f, m
"""


def flight_feature_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Departure time buckets, late flag, carrier index by frequency and its one-hot vector."""
    f = unique_flights(spark, folder, ["dep_time", "dep_delay", "carrier"]).where(F.col("dep_time").isNotNull())
    f = f.withColumn("dep_time_d", F.col("dep_time").cast("double"))
    bucketed = Bucketizer(splits=DEP_TIME_SPLITS, inputCol="dep_time_d", outputCol="dep_bucket_d").transform(f)
    indexer = StringIndexer(inputCol="carrier", outputCol="carrier_index_d", stringOrderType="frequencyDesc")
    indexed = indexer.fit(bucketed).transform(bucketed)
    encoded = OneHotEncoder(inputCol="carrier_index_d", outputCol="carrier_vec", dropLast=True).fit(indexed).transform(indexed)
    return encoded.select(
        "flight_id",
        F.col("dep_bucket_d").cast("int").alias("dep_bucket"),
        F.when(F.col("dep_delay").isNull(), F.lit(None).cast("int"))
        .when(F.col("dep_delay") > 15, 1).otherwise(0).alias("late"),
        F.col("carrier_index_d").cast("int").alias("carrier_index"),
        vector_to_array("carrier_vec").alias("carrier_onehot"),
    )


# --------------------------------------------------------------------------- statistics

CORRELATION_VARIABLES = [
    "dep_delay", "arr_delay", "taxi_out", "taxi_in",
    "crs_elapsed_time", "actual_elapsed_time", "air_time", "distance",
]


def _nan_to_null(c):
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def delay_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample covariance and Pearson correlation of every ordered pair, in long form.

    One aggregate pass computes every pair over rows where both values are present.
    """
    vs = CORRELATION_VARIABLES
    f = unique_flights(spark, folder, vs)
    aggs = []
    pairs = [(a, b) for i, a in enumerate(vs) for b in vs[i:]]
    for a, b in pairs:
        aggs.append(F.covar_samp(a, b).alias(f"cov__{a}__{b}"))
        aggs.append(F.corr(a, b).alias(f"cor__{a}__{b}"))
    wide = f.agg(*aggs)
    rows = []
    for a, b in pairs:
        for x, y in ((a, b), (b, a)) if a != b else ((a, b),):
            rows.append(F.struct(
                F.lit(x).alias("var_a"), F.lit(y).alias("var_b"),
                F.col(f"cov__{a}__{b}").alias("covariance"),
                _nan_to_null(F.col(f"cor__{a}__{b}")).alias("corr"),
            ))
    return wide.select(F.inline(F.array(*rows)))


def delay_correlation_matrix_sql() -> str:
    vs = CORRELATION_VARIABLES
    cols = ", ".join(vs)
    parts = [
        f"SELECT '{a}' AS var_a, '{b}' AS var_b, covar_samp({a}, {b}) AS covariance, "
        f"CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS corr FROM f"
        for a in vs for b in vs
    ]
    return f"WITH f AS (SELECT DISTINCT flight_id, {cols} FROM flights)\n" + "\nUNION ALL\n".join(parts)


def delay_collinear_pairs(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Pairs (a before b in the variable list) whose |correlation| exceeds ``threshold``."""
    m = delay_correlation_matrix(spark, folder)
    order = F.array_position(F.array(*[F.lit(v) for v in CORRELATION_VARIABLES]), F.col("var_a")) < F.array_position(
        F.array(*[F.lit(v) for v in CORRELATION_VARIABLES]), F.col("var_b")
    )
    return m.where(order & (F.abs("corr") > threshold)).select("var_a", "var_b", "corr")


def delay_collinear_pairs_sql(threshold: float = 0.8) -> str:
    vs = CORRELATION_VARIABLES
    cols = ", ".join(vs)
    parts = [
        f"SELECT '{a}' AS var_a, '{b}' AS var_b, corr({a}, {b}) AS corr FROM f"
        for i, a in enumerate(vs) for b in vs[i + 1:]
    ]
    return (
        f"WITH f AS (SELECT DISTINCT flight_id, {cols} FROM flights), p AS (\n"
        + "\nUNION ALL\n".join(parts)
        + f")\nSELECT * FROM p WHERE abs(corr) > {threshold}"
    )


PROFILE_VARIABLES = ["dep_delay", "taxi_out", "distance"]


def delay_profile_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, min, exact quartiles and max of measures within each delay category."""
    f = unique_flights(spark, folder, ["arr_delay"] + PROFILE_VARIABLES).where(F.col("arr_delay").isNotNull())
    f = f.withColumn("category", C.delay_category("arr_delay"))
    aggs = []
    for v in PROFILE_VARIABLES:
        aggs += [
            F.count(v).alias(f"n__{v}"), F.avg(v).alias(f"mean__{v}"), F.min(v).alias(f"min__{v}"),
            F.percentile(v, [0.25, 0.5, 0.75]).alias(f"q__{v}"), F.max(v).alias(f"max__{v}"),
        ]
    wide = f.groupBy("category").agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(v).alias("variable"), F.col(f"n__{v}").alias("n"), F.col(f"mean__{v}").alias("mean"),
            F.col(f"min__{v}").cast("double").alias("min"), F.col(f"q__{v}")[0].alias("q1"),
            F.col(f"q__{v}")[1].alias("median"), F.col(f"q__{v}")[2].alias("q3"),
            F.col(f"max__{v}").cast("double").alias("max"),
        )
        for v in PROFILE_VARIABLES
    ])
    return wide.select("category", F.inline(rows))


def delay_profile_by_category_sql() -> str:
    parts = [
        f"SELECT category, '{v}' AS variable, count({v}) AS n, avg({v}) AS mean, min({v}) AS min, "
        f"quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.5) AS median, quantile_cont({v}, 0.75) AS q3, "
        f"max({v}) AS max FROM c GROUP BY category"
        for v in PROFILE_VARIABLES
    ]
    return (
        "WITH f AS (SELECT DISTINCT flight_id, arr_delay, dep_delay, taxi_out, distance FROM flights WHERE arr_delay IS NOT NULL),\n"
        "c AS (SELECT *, CASE WHEN arr_delay < 15 THEN 'None' WHEN arr_delay < 60 THEN 'Slight' ELSE 'Huge' END AS category FROM f)\n"
        + "\nUNION ALL\n".join(parts)
    )


DEPENDENCY_ATTRIBUTES = [
    "fl_date", "month", "day_of_week", "carrier", "tail_num", "origin", "origin_city", "dest", "dest_city", "cancellation_code",
]


def flight_attribute_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which flight attributes determine another, and how many of their values break the rule.

    Repeated deliveries of a flight change no count, so they are not removed first.
    """
    pairs = Q.attribute_dependencies(load(spark, folder, "flights"), DEPENDENCY_ATTRIBUTES)
    return pairs.withColumnsRenamed({"determinant": "attribute_a", "dependent": "attribute_b"})


FLIGHT_ATTRIBUTE_DEPENDENCIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS attribute_a, '{b}' AS attribute_b, count(*) AS n_values, count(*) FILTER (n > 1) AS n_broken, "
    f"count(*) > 0 AND count(*) FILTER (n > 1) = 0 AS determines FROM (SELECT {a}, count(DISTINCT {b}) AS n "
    f"FROM flights WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a})"
    for a in DEPENDENCY_ATTRIBUTES for b in DEPENDENCY_ATTRIBUTES if a != b
)
