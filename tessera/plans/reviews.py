"""Product reviews: ingest, term statistics, n-grams, TF-IDF, summaries and a
stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import columns as C
from tessera.operators import text as X
from tessera.operators.sampling import uniform_draw
from tessera.session import output_path
from tessera.sources.tables import load

REVIEW_KEY = ["reviewer_id", "asin", "unix_review_time"]


def unique_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with repeated rows dropped."""
    return load(spark, folder, "reviews").distinct()


def review_label(overall="overall"):
    """1.0 for ratings of 4 or more, else 0.0."""
    return F.when(F.col(overall) >= 4, 1.0).otherwise(0.0)


def review_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Clean review table: repeats dropped, label, UTC review date, helpfulness ratio, text flag."""
    target = target or output_path(spark, "review_ingest")
    r = unique_reviews(spark, folder)
    votes = F.col("helpful")
    total = F.try_element_at(votes, F.lit(2))
    clean = r.select(
        "reviewer_id", "asin", "overall",
        review_label().alias("label"),
        C.utc_date_of_seconds("unix_review_time").alias("review_date"),
        F.when(total.isNull() | (total == 0), F.lit(None).cast("double"))
        .otherwise(F.try_element_at(votes, F.lit(1)).cast("double") / total.cast("double")).alias("helpful_ratio"),
        F.coalesce(F.col("review_text").rlike(r"\S"), F.lit(False)).alias("has_text"),
        "reviewer_name", "helpful", "review_text", "summary", "unix_review_time", "review_time",
    )
    clean.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


REVIEW_INGEST_SQL = r"""
SELECT reviewer_id, asin, overall, CASE WHEN overall >= 4 THEN 1.0 ELSE 0.0 END AS label,
  CAST(to_timestamp(unix_review_time) AS DATE) AS review_date,
  CASE WHEN helpful[2] IS NULL OR helpful[2] = 0 THEN NULL ELSE helpful[1] / helpful[2] END AS helpful_ratio,
  coalesce(regexp_matches(review_text, '\S'), false) AS has_text,
  reviewer_name, helpful, review_text, summary, unix_review_time, review_time
FROM (SELECT DISTINCT * FROM reviews)
"""


def _tokens(spark: SparkSession, df: DataFrame, remove_stop_words: bool) -> DataFrame:
    df = df.withColumn("tokens", X.tokenize("review_text", X.REVIEW_SPLIT, lower=True))
    if remove_stop_words:
        df = df.withColumn("tokens", X.remove_words("tokens", X.stop_words(spark, "english")))
    return df


def review_term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each token over all reviews and the number of reviews holding it."""
    r = unique_reviews(spark, folder).where(F.col("review_text").isNotNull())
    return X.term_frequency(_tokens(spark, r.select("review_text"), True), "tokens")


def review_ngrams(spark: SparkSession, folder: str, sizes: tuple[int, ...] = (2, 3, 4)) -> DataFrame:
    """Occurrences of each word n-gram (n in ``sizes``) over all reviews."""
    r = _tokens(spark, unique_reviews(spark, folder).where(F.col("review_text").isNotNull()).select("review_text"), False)
    def tagged(n: int):
        return F.transform(X.ngrams("tokens", n), lambda g: F.struct(F.lit(n).alias("n"), g.alias("ngram")))

    grams = F.flatten(F.array(*[tagged(n) for n in sizes]))
    return r.select(F.explode(grams).alias("g")).groupBy("g.n", "g.ngram").agg(F.count(F.lit(1)).alias("count"))


REVIEW_NGRAMS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM reviews WHERE review_text IS NOT NULL),
t AS (SELECT list_filter(regexp_split_to_array(lower(review_text), '\s+|[,.()"]'), lambda x: x <> '') AS tk FROM r),
g AS (SELECT n, array_to_string(tk[i:i + n - 1], ' ') AS ngram FROM t, (VALUES (2), (3), (4)) v(n),
      generate_series(1, len(tk) - n + 1) s(i) WHERE len(tk) >= n)
SELECT n, ngram, count(*) AS count FROM g GROUP BY n, ngram
"""


def review_top_tfidf_terms(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """The ``top`` heaviest TF-IDF terms of each review (ties by term)."""
    r = unique_reviews(spark, folder).select(*REVIEW_KEY, "review_text")
    n_docs = r.select(*REVIEW_KEY).distinct().count()
    toks = _tokens(spark, r.where(F.col("review_text").isNotNull()), True)
    w = X.tfidf_long(toks, REVIEW_KEY, "tokens", n_docs=n_docs)
    ranked = w.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*REVIEW_KEY).orderBy(F.desc("weight"), F.asc("term")))
    ).where(F.col("rank") <= top)
    return ranked.select(*REVIEW_KEY, F.col("rank").cast("int"), "term", "weight")


def review_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample sd, min, exact quartiles and max of the rating and the text length."""
    r = unique_reviews(spark, folder).select(
        F.col("overall").alias("overall"), F.length("review_text").cast("double").alias("text_length")
    )
    variables = ["overall", "text_length"]
    aggs = []
    for v in variables:
        aggs += [F.count(v).alias(f"n__{v}"), F.avg(v).alias(f"m__{v}"), F.stddev_samp(v).alias(f"s__{v}"),
                 F.min(v).alias(f"lo__{v}"), F.percentile(v, [0.25, 0.5, 0.75]).alias(f"q__{v}"), F.max(v).alias(f"hi__{v}")]
    wide = r.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(f"n__{v}").alias("count"), F.col(f"m__{v}").alias("mean"),
                 F.col(f"s__{v}").alias("stddev"), F.col(f"lo__{v}").alias("min"), F.col(f"q__{v}")[0].alias("q1"),
                 F.col(f"q__{v}")[1].alias("median"), F.col(f"q__{v}")[2].alias("q3"), F.col(f"hi__{v}").alias("max"))
        for v in variables
    ])
    return wide.select(F.inline(rows))


REVIEW_RATING_SUMMARY_SQL = """
WITH r AS (SELECT overall, length(review_text)::DOUBLE AS text_length FROM (SELECT DISTINCT * FROM reviews))
SELECT 'overall' AS variable, count(overall) AS count, avg(overall) AS mean, stddev_samp(overall) AS stddev, min(overall) AS min,
  quantile_cont(overall, 0.25) AS q1, quantile_cont(overall, 0.5) AS median, quantile_cont(overall, 0.75) AS q3, max(overall) AS max FROM r
UNION ALL
SELECT 'text_length', count(text_length), avg(text_length), stddev_samp(text_length), min(text_length),
  quantile_cont(text_length, 0.25), quantile_cont(text_length, 0.5), quantile_cont(text_length, 0.75), max(text_length) FROM r
"""


def stratified_review_sample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Seeded per-row draw keeping every negative and a share n0/n1 of positives; counts per label."""
    r = unique_reviews(spark, folder).withColumn("label", review_label().cast("int"))
    counts = {row["label"]: row["count"] for row in r.groupBy("label").count().collect()}
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    share = (n0 / n1) if n1 else 0.0
    # The draw hashes the whole (deduplicated) row with the seed, so the same seed
    # keeps the same rows however the table is split into partitions.
    draw = uniform_draw([F.col(c) for c in r.columns], seed)
    sample = r.where((F.col("label") == 0) | (draw < F.lit(share)))
    return sample.groupBy("label").agg(F.count(F.lit(1)).alias("n_sampled"))
