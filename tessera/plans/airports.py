"""Airport profiles and their multivariate analysis: rescaled traffic and delay
profiles per origin, principal components, distances, k-means and single-link
clusters.

A profile table has one row per origin airport, so its size is bounded by the
number of airports; the per-airport aggregation over the flights is the only
pass that grows with the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import stats as S
from tessera.plans.flights import unique_flights
from tessera.session import cut_lineage, output_path
from tessera.sources.tables import load

PROFILE_COLUMNS = ["n_flights", "mean_dep_delay", "mean_arr_delay", "mean_distance", "mean_taxi_out", "cancel_rate"]
MIN_FLIGHTS = 20


def airport_profiles(spark: SparkSession, folder: str, min_flights: int = MIN_FLIGHTS) -> DataFrame:
    """One min-max rescaled profile per origin with at least ``min_flights`` flights."""
    f = unique_flights(spark, folder, ["origin", "dep_delay", "arr_delay", "distance", "taxi_out", "cancelled"])
    raw = f.groupBy("origin").agg(
        F.count(F.lit(1)).cast("double").alias("n_flights"),
        F.avg("dep_delay").alias("mean_dep_delay"),
        F.avg("arr_delay").alias("mean_arr_delay"),
        F.avg("distance").alias("mean_distance"),
        F.avg("taxi_out").alias("mean_taxi_out"),
        F.avg("cancelled").cast("double").alias("cancel_rate"),
    ).where(F.col("n_flights") >= min_flights)
    return S.minmax_rescale(cut_lineage(raw), PROFILE_COLUMNS)


AIRPORT_PROFILES_SQL = """
WITH f AS (SELECT DISTINCT flight_id, origin, dep_delay, arr_delay, distance, taxi_out, cancelled FROM flights),
p AS (SELECT origin, count(*)::DOUBLE AS n_flights, avg(dep_delay) AS mean_dep_delay, avg(arr_delay) AS mean_arr_delay,
  avg(distance) AS mean_distance, avg(taxi_out) AS mean_taxi_out, avg(cancelled)::DOUBLE AS cancel_rate
  FROM f GROUP BY origin HAVING count(*) >= 20)
SELECT origin,
""" + ",\n".join(
    f"  CASE WHEN max({c}) OVER () = min({c}) OVER () THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
    f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}"
    for c in PROFILE_COLUMNS
) + "\nFROM p"


def complete_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles without rows holding a null."""
    return cut_lineage(airport_profiles(spark, folder).dropna(subset=PROFILE_COLUMNS))


def airport_pca(spark: SparkSession, folder: str, target: str | None = None, share: float = 0.95) -> DataFrame:
    """Eigenvalues, shares and cumulative shares of the standardised profiles; flags the
    smallest number of components reaching ``share``.

    Side outputs under ``target``: airport scores, and per variable the loadings,
    cos2 and contributions.
    """
    target = target or output_path(spark, "airport_pca")
    p = complete_profiles(spark, folder)
    eig, vectors, scores = S.pca(p, "origin", PROFILE_COLUMNS)
    scores.write.mode("overwrite").parquet(f"{target}/scores")
    quality = S.variable_quality(PROFILE_COLUMNS, eig["eigenvalue"].to_numpy(), vectors)
    spark.createDataFrame(quality).write.mode("overwrite").parquet(f"{target}/variables")
    reach = int(np.argmax(eig["cumulative"].to_numpy() >= share - 1e-12)) + 1
    eig["needed"] = eig["component"] == reach
    return spark.createDataFrame(eig).select(
        F.col("component").cast("int"), "eigenvalue", "share", "cumulative", F.col("needed").cast("boolean")
    )


def airport_pca_map(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Airports, profile variables and states on the first two principal components.

    Missing profile values take the column's mean; a constant variable lies at the origin.
    States are the mean of their airports and do not influence the components; airports
    without a known state count as 'unknown'.  An airport's first coordinate serves as an index.
    ``cos2`` is the share of an item's squares that the two components hold, ``contribution``
    its percentage of the first one within its kind.

    Side outputs under ``target``: the variables ranked by cos2, and per variable the mean,
    spread and weights that place new airports.
    """
    target = target or output_path(spark, "airport_pca_map")
    profiles = airport_profiles(spark, folder)
    means = {c: mean or 0.0 for c, (mean, _) in S.moments(profiles, PROFILE_COLUMNS).items()}
    profiles = cut_lineage(profiles.fillna(means))
    spreads = S.moments(profiles, PROFILE_COLUMNS)
    varying = [c for c in PROFILE_COLUMNS if (spreads[c][1] or 0.0) > 1e-12]
    if varying:
        eig, vectors, scores = S.pca(profiles, "origin", varying)
        loadings = vectors * np.sqrt(np.maximum(eig["eigenvalue"].to_numpy(), 0.0))
    else:
        vectors, loadings, scores = np.zeros((0, 0)), np.zeros((0, 0)), profiles.select("origin")
    axes = [f"pc{k + 1}" for k in range(max(2, len(varying)))]

    def rows(table: np.ndarray) -> dict[str, list[float]]:
        padded = np.zeros((len(PROFILE_COLUMNS), len(axes)))
        padded[[PROFILE_COLUMNS.index(c) for c in varying], : len(varying)] = table
        return dict(zip(PROFILE_COLUMNS, padded.tolist(), strict=True))

    spark.createDataFrame(
        [(c, means[c], spreads[c][0], spreads[c][1], weights) for c, weights in rows(vectors).items()],
        "variable string, fill double, mean double, sd double, weights array<double>",
    ).write.mode("overwrite").parquet(f"{target}/preparation")
    scores = scores.select("origin", *(a if a in scores.columns else F.lit(0.0).alias(a) for a in axes))
    variables = spark.createDataFrame([(c, *x) for c, x in rows(loadings).items()], ["name", *axes])
    known = load(spark, folder, "airports").groupBy(F.col("iata").alias("origin")).agg(F.min("state").alias("state"))
    states = scores.join(known, "origin", "left").groupBy(F.coalesce("state", F.lit("unknown")).alias("name"))

    def placed(kind: str, items: DataFrame) -> DataFrame:
        squares = sum(F.col(a) ** 2 for a in axes)
        share = F.lit(None).cast("double")
        if kind != "state":
            total = items.agg(F.sum(F.col("pc1") ** 2)).first()[0]
            share = 100 * F.col("pc1") ** 2 / F.lit(total) if total else share
        cos2 = F.when(squares > 0, F.least((F.col("pc1") ** 2 + F.col("pc2") ** 2) / squares, F.lit(1.0)))
        return items.select(
            F.lit(kind).alias("kind"), "name", F.col("pc1").alias("dim1"), F.col("pc2").alias("dim2"),
            cos2.alias("cos2"), share.alias("contribution"),
        )

    variables = placed("variable", variables)
    variables.orderBy(F.desc("cos2"), "name").write.mode("overwrite").parquet(f"{target}/variables")
    out = placed("airport", scores.withColumnRenamed("origin", "name")).unionAll(variables)
    return out.unionAll(placed("state", states.agg(*(F.avg(a).alias(a) for a in axes))))


def airport_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Euclidean distance between every pair of complete airport profiles (a < b)."""
    p = complete_profiles(spark, folder)
    d = S.pairwise_distances(p, "origin", PROFILE_COLUMNS)
    return d.select(F.col("a").alias("airport_a"), F.col("b").alias("airport_b"), "distance")


AIRPORT_DISTANCES_SQL = f"""
WITH p AS ({AIRPORT_PROFILES_SQL}),
c AS (SELECT * FROM p WHERE {" AND ".join(f"{c} IS NOT NULL" for c in PROFILE_COLUMNS)})
SELECT x.origin AS airport_a, y.origin AS airport_b,
  sqrt({" + ".join(f"(x.{c} - y.{c}) ^ 2" for c in PROFILE_COLUMNS)}) AS distance
FROM c x JOIN c y ON x.origin < y.origin
"""


def airport_kmeans(
    spark: SparkSession,
    folder: str,
    ks: tuple[int, ...] = tuple(range(2, 9)),
    starts: int = 25,
    seed: int = 7,
    target: str | None = None,
) -> DataFrame:
    """Elbow (best WSS over ``starts`` seeded starts) and mean silhouette for each k.

    Side outputs under ``target`` for the k with the highest mean silhouette:
    assignments with each airport's silhouette and a negative flag, and per
    cluster the centre and the mean, min, max and range of every variable.
    """
    target = target or output_path(spark, "airport_kmeans")
    p = complete_profiles(spark, folder)
    n = p.count()
    if n < max(ks):
        raise ValueError(f"{n} complete profiles cannot form {max(ks)} clusters")
    assign_all, costs = S.kmeans_restarts(p, "origin", PROFILE_COLUMNS, ks, starts=starts, seed=seed)
    assign_all = cut_lineage(assign_all)
    dist = cut_lineage(S.pairwise_distances(p, "origin", PROFILE_COLUMNS))
    rows, per_point = [], {}
    for k, wss in costs.items():
        assign = assign_all.where(F.col("k") == k).select("origin", "cluster")
        sil = cut_lineage(S.silhouette(assign, dist, "origin", "cluster"))
        mean_sil = sil.agg(F.avg("silhouette")).first()[0]
        rows.append((k, float(wss), float(mean_sil)))
        per_point[k] = sil
    best_k = max(rows, key=lambda r: r[2])[0]
    chosen = per_point[best_k].withColumn("negative", F.col("silhouette") < 0)
    chosen.write.mode("overwrite").parquet(f"{target}/assignment")
    joined = p.join(chosen.select("origin", "cluster"), "origin")
    profile = joined.groupBy("cluster").agg(*[
        agg for c in PROFILE_COLUMNS for agg in (
            F.avg(c).alias(f"{c}_mean"), F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"),
            (F.max(c) - F.min(c)).alias(f"{c}_range"),
        )
    ])
    profile.write.mode("overwrite").parquet(f"{target}/clusters")
    return spark.createDataFrame(rows, "k int, wss double, silhouette double")


def airport_mst_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The edges of the minimum spanning forest of the complete profiles."""
    forest = S.minimum_spanning_forest(S.pairwise_distances(complete_profiles(spark, folder), "origin", PROFILE_COLUMNS))
    return forest.select(F.col("a").alias("airport_a"), F.col("b").alias("airport_b"), "distance")


def airport_single_link_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Single-linkage clusters of the complete profiles cut into ``k`` groups."""
    p = complete_profiles(spark, folder)
    dist = S.pairwise_distances(p, "origin", PROFILE_COLUMNS)
    cl = S.single_link(p.select(F.col("origin").alias("id")), dist, k)
    return cl.select(F.col("id").alias("airport"), "cluster")


def airport_bisecting_clusters(spark: SparkSession, folder: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Top-down hierarchical clusters of the complete profiles (bisecting k-means) cut into ``k`` groups.

    Stands in where complete or average linkage would be wanted: it splits the
    largest cluster in two until ``k`` remain, distributed by ``pyspark.ml``,
    without a pairwise distance matrix.  Returns (airport, cluster).
    """
    p = complete_profiles(spark, folder)
    data = VectorAssembler(inputCols=PROFILE_COLUMNS, outputCol="_x").transform(p)
    model = BisectingKMeans(k=k, seed=seed, featuresCol="_x", predictionCol="cluster").fit(data)
    return model.transform(data).select(F.col("origin").alias("airport"), "cluster")
