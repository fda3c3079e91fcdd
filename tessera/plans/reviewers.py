"""Reviewers: segments by how they write, and products that share their reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.stats import kmeans_restarts, moments, squared_silhouettes
from tessera.plans.reviews import unique_reviews
from tessera.session import cut_lineage, output_path

PROFILE = ["n_reviews", "mean_rating", "mean_length"]
POINT = ["x_reviews", "x_rating", "x_length"]
SEGMENTS, STARTS, SEED = range(2, 9), 25, 5


def reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Number, mean rating and mean text length of each reviewer's reviews; no text has length 0."""
    length = F.coalesce(F.length("review_text"), F.lit(0))
    return reviews.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("overall").alias("mean_rating"), F.avg(length).alias("mean_length")
    )


def reviewer_segments(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every reviewer with a segment: k-means clusters of how much, how favourably and at what length they write.

    Counts and lengths are taken as logarithms, and all three are standardised.  Of 2 to 8
    segments, each the best of 25 starts, the number with the largest mean silhouette is
    kept.  The sum of squares and mean silhouette of every number, and a profile of the
    kept segments, are written under ``target``.  If all reviewers are alike they are one segment.
    """
    target = target or output_path(spark, "reviewer_segments")
    raw = reviewer_profiles(unique_reviews(spark, folder)).withColumns(
        {"x_reviews": F.log("n_reviews"), "x_rating": F.col("mean_rating"), "x_length": F.log1p("mean_length")}
    )
    raw = cut_lineage(raw)
    spread = moments(raw, POINT)
    points = cut_lineage(raw.withColumns({c: (F.col(c) - spread[c][0]) / spread[c][1] if spread[c][1] else F.lit(0.0) for c in POINT}))
    different = points.select(*POINT).distinct().limit(max(SEGMENTS)).count()
    ks = [k for k in SEGMENTS if k <= different]
    best, scores = points.withColumns({"segment": F.lit(0), "silhouette": F.lit(0.0)}), []
    if ks:
        assigned, costs = kmeans_restarts(points, "reviewer_id", POINT, ks, STARTS, SEED)
        assigned = cut_lineage(assigned)
        found = {}
        for k in ks:
            own = points.join(assigned.where(F.col("k") == k).select("reviewer_id", F.col("cluster").alias("segment")), "reviewer_id")
            found[k] = squared_silhouettes(cut_lineage(own), POINT, "segment")
            scores.append((k, float(costs[k]), found[k].agg(F.avg("silhouette")).first()[0]))
        best = found[max(scores, key=lambda s: s[2])[0]]
        # Clusters that ended empty leave no gap in the numbering.
        used = sorted(r[0] for r in best.select("segment").distinct().collect())
        best = best.withColumn("segment", F.array_position(F.lit(used), F.col("segment")).cast("int") - 1)
    best = cut_lineage(best.select("reviewer_id", *PROFILE, "segment", "silhouette"))
    spark.createDataFrame(scores, "k int, sum_of_squares double, silhouette double").write.mode("overwrite").parquet(f"{target}/numbers_of_segments")
    about = (f(c).alias(f"{c}_{n}") for c in PROFILE for n, f in (("mean", F.avg), ("min", F.min), ("max", F.max), ("range", lambda c: F.max(c) - F.min(c))))
    best.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), *about).write.mode("overwrite").parquet(f"{target}/segments")
    return best
