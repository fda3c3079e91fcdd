"""Sentiment model of product reviews and scoring of review messages as they arrive.

The model is one ``pyspark.ml`` pipeline (tokens, stop words, counts over a
bounded vocabulary, inverse document frequency, elastic-net logistic
regression), fitted on a class-balanced sample and saved, so the scoring
stream loads exactly the preparation it was trained with.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, CountVectorizer, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import text as X
from tessera.operators.sampling import uniform_draw
from tessera.plans.reviews import review_label, unique_reviews
from tessera.session import cut_lineage, output_path
from tessera.sources import schemas

# Vocabulary bound and the least number of reviews a term must occur in.
VOCABULARY_SIZE = 20000
MIN_DOCUMENTS = 4
# Number of heaviest vocabulary terms reported beside the model.
TOP_TERMS = 20
# Schema of the JSON payload of a review message.
MESSAGE_SCHEMA = "reviewTS string"
SEED = 17


def sentiment_pipeline() -> Pipeline:
    tokens = RegexTokenizer(inputCol="review_text", outputCol="tokens", pattern=X.REVIEW_SPLIT, toLowercase=True)
    kept = StopWordsRemover(inputCol="tokens", outputCol="words")
    counts = CountVectorizer(inputCol="words", outputCol="tf", vocabSize=VOCABULARY_SIZE, minDF=MIN_DOCUMENTS)
    idf = IDF(inputCol="tf", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.5, maxIter=100)
    return Pipeline(stages=[tokens, kept, counts, idf, lr])


def balanced_sample(df: DataFrame, label: str, seed: int) -> DataFrame:
    """Seeded stratified sample keeping every minority row and about as many of each other class.

    Each row's draw hashes the row with the seed, so the sample does not
    depend on how the table is partitioned.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    smallest = min(counts.values())
    draw = uniform_draw([F.col(c) for c in df.columns], seed)
    keep = F.lit(False)
    for value, n in counts.items():
        keep = keep | ((F.col(label) == F.lit(value)) & (draw < F.lit(min(1.0, smallest / n))))
    return df.where(keep)


def heaviest_terms(model: PipelineModel, n: int = TOP_TERMS) -> list[tuple[str, float]]:
    """The ``n`` vocabulary terms with the largest absolute model coefficient."""
    vocabulary = model.stages[2].vocabulary
    weights = model.stages[-1].coefficients.toArray()
    ranked = sorted(zip(vocabulary, weights), key=lambda t: (-abs(t[1]), t[0]))
    return [(t, float(w)) for t, w in ranked[:n]]


def review_sentiment_model(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Fit and evaluate the review sentiment pipeline; returns test AUC and accuracy.

    Side outputs under ``target``: the fitted pipeline (``model``) and the
    heaviest vocabulary terms (``top_terms``).
    """
    target = target or output_path(spark, "review_sentiment_model")
    r = unique_reviews(spark, folder).where(F.col("review_text").rlike(r"\S"))
    r = r.select("reviewer_id", "asin", "unix_review_time", "review_text", review_label().alias("label"))
    r = balanced_sample(r, "label", SEED)
    u = uniform_draw([F.col("reviewer_id"), F.col("asin"), F.col("unix_review_time"), F.col("review_text")], SEED)
    train, test = cut_lineage(r.where(u < 0.8)), cut_lineage(r.where(u >= 0.8))
    model = sentiment_pipeline().fit(train)
    model.write().overwrite().save(os.path.join(target, "model"))
    spark.createDataFrame(heaviest_terms(model), "term string, coefficient double").write.mode("overwrite").parquet(
        os.path.join(target, "top_terms")
    )
    pred = cut_lineage(model.transform(test))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(pred)
    acc = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(pred)
    for d in (pred, train, test):
        d.unpersist()
    return spark.createDataFrame([("auc", float(auc)), ("accuracy", float(acc))], "metric string, value double")


def parse_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(messages with a review text, the others) from raw topic rows.

    The payload is decoded as UTF-8 and parsed by :data:`MESSAGE_SCHEMA`;
    extra fields are ignored.  A null payload, bad JSON or a null or missing
    text sends the message to the second frame with its offset and raw text.
    """
    raw = messages.select("msg_offset", F.col("value").cast("string").alias("payload"))
    parsed = raw.withColumn("review_text", F.from_json("payload", MESSAGE_SCHEMA).getField("reviewTS"))
    good = parsed.where(F.col("review_text").isNotNull()).select("msg_offset", "review_text")
    bad = parsed.where(F.col("review_text").isNull()).select("msg_offset", "payload")
    return good, bad


def score_messages(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """(msg_offset, review_text, prediction, probability of class 1) for parsed messages."""
    return model.transform(messages).select(
        "msg_offset", "review_text", "prediction", vector_to_array("probability")[1].alias("probability")
    )


def start_message_scoring(
    spark: SparkSession, source: str, model_path: str, target: str, checkpoint: str
) -> list[StreamingQuery]:
    """Stream the topic files in ``source``: predictions and quarantine appended to parquet sinks.

    Both sinks are file sinks with their own checkpoint, so a restart resumes
    after the last committed batch and no message is scored twice.
    """
    stream = spark.readStream.schema(schemas.REVIEW_MESSAGES).option("maxFilesPerTrigger", 1).parquet(source)
    good, bad = parse_messages(stream)
    model = PipelineModel.load(model_path)
    queries = []
    for name, df in (("predictions", score_messages(model, good)), ("quarantine", bad)):
        queries.append(
            df.writeStream.format("parquet").outputMode("append")
            .option("path", os.path.join(target, name))
            .option("checkpointLocation", os.path.join(checkpoint, name))
            .trigger(availableNow=True).start()
        )
    return queries


def run_message_scoring(spark: SparkSession, source: str, model_path: str, target: str, checkpoint: str) -> DataFrame:
    """Score every message now in ``source`` (resuming from ``checkpoint``); return all predictions."""
    for q in start_message_scoring(spark, source, model_path, target, checkpoint):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return spark.read.parquet(os.path.join(target, "predictions"))
