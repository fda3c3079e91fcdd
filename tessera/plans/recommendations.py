"""Products to recommend next to each other, from who reviewed both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage
from tessera.sources.tables import load

# One row meets at most about this many products of its reviewer in one task.
SHARE_PRODUCTS = 1_000


def shared_members(members: DataFrame, group: str, item: str) -> DataFrame:
    """(one, other, n_common): the groups that hold both items, for every pair one < other that shares any.

    ``members`` holds distinct (group, item) rows.  The items of a large group are dealt into
    shares, so that its pairs are made in many tasks; pairs are counted before the shuffle.
    """
    shares = members.groupBy(group).agg(F.ceil(F.count("*") / SHARE_PRODUCTS).cast("int").alias("shares"))
    sized = members.join(shares.where("shares > 1"), group, "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
    one = sized.select(group, F.col(item).alias("one"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    other = sized.select(group, F.col(item).alias("other"), F.pmod(F.xxhash64(item), "shares").cast("int").alias("share"))
    return one.join(other, [group, "share"]).where("one < other").groupBy("one", "other").agg(F.count("*").alias("n_common"))


def products_reviewed_together(spark: SparkSession, folder: str, best: int = 5, least: int = 2) -> DataFrame:
    """The ``best`` partners of each product by the share of reviewers that both have.

    ``similarity`` is the number of reviewers of both over that of either.  Pairs with fewer
    than ``least`` common reviewers may be chance and are left out.
    """
    reviews = cut_lineage(load(spark, folder, "reviews").select("reviewer_id", "asin").distinct())
    sizes = reviews.groupBy("asin").agg(F.count("*").alias("n"))
    pairs = shared_members(reviews, "reviewer_id", "asin").where(F.col("n_common") >= least)
    pairs = pairs.join(sizes.toDF("one", "n_one"), "one").join(sizes.toDF("other", "n_other"), "other")
    pairs = pairs.withColumn("similarity", F.col("n_common") / (F.col("n_one") + F.col("n_other") - F.col("n_common")))
    ends = F.array(F.struct(F.col("one").alias("asin"), F.col("other").alias("other_asin")), F.struct(F.col("other").alias("asin"), F.col("one").alias("other_asin")))
    partners = pairs.select(F.explode(ends).alias("p"), "n_common", "similarity").select("p.*", "n_common", "similarity")
    order = Window.partitionBy("asin").orderBy(F.desc("similarity"), F.desc("n_common"), "other_asin")
    ranked = partners.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("asin", "rank", "other_asin", "n_common", "similarity")


PRODUCTS_REVIEWED_TOGETHER_SQL = """
WITH r AS (SELECT DISTINCT reviewer_id, asin FROM reviews), s AS (SELECT asin, count(*) AS n FROM r GROUP BY asin),
p AS (SELECT a.asin, b.asin AS other_asin, count(*) AS n_common FROM r a JOIN r b USING (reviewer_id) WHERE a.asin <> b.asin GROUP BY ALL HAVING count(*) >= 2),
q AS (SELECT p.asin, other_asin, n_common, n_common / (s.n + t.n - n_common) AS similarity FROM p JOIN s ON s.asin = p.asin JOIN s t ON t.asin = other_asin)
SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY similarity DESC, n_common DESC, other_asin) AS rank, other_asin, n_common, similarity
FROM q QUALIFY rank <= 5
"""
