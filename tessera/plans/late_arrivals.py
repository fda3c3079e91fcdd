"""Late arrival (15 minutes or more) predicted for every flight, and what its terms explain."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import evaluation as EV
from tessera.operators.sampling import stratified_folds
from tessera.operators.stats import pseudo_r2
from tessera.plans.flights import unique_flights
from tessera.session import cut_lineage, output_path

NUMBERS = ["dep_delay", "taxi_out", "distance", "crs_dep_time"]
CATEGORIES = ["carrier", "month", "day_of_week"]
TERMS = {"dep_delay": False, "taxi_out": False, "distance": False, "carrier": True, "month": True}
FOLDS = 5


def late_flights(spark: SparkSession, folder: str, cols: list[str], known: list[str]) -> DataFrame:
    """Flights with the ``known`` columns present, and ``label`` 1 for a late arrival."""
    f = unique_flights(spark, folder, sorted({*cols, *known, "arr_delay"})).dropna(subset=["arr_delay", *known])
    return f.withColumn("label", (F.col("arr_delay") >= 15).cast("int")).select("flight_id", "label", *cols)


def logistic(numbers: list[str], categories: list[str], **settings) -> Pipeline:
    """Logistic model with medians for missing numbers and a level of its own for missing categories."""
    stages, inputs = [], []
    if numbers:
        inputs += [f"{c}_filled" for c in numbers]
        stages.append(Imputer(inputCols=numbers, outputCols=inputs[:], strategy="median"))
    if categories:
        indexed, spread = [f"{c}_index" for c in categories], [f"{c}_levels" for c in categories]
        stages.append(StringIndexer(inputCols=categories, outputCols=indexed, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=spread, dropLast=False))
        inputs += spread
    return Pipeline(stages=[*stages, VectorAssembler(inputCols=inputs, outputCol="features"), LogisticRegression(**settings)])


def delay_out_of_fold(spark: SparkSession, folder: str, target: str | None = None, seed: int = 31) -> DataFrame:
    """Every flight's late arrival predicted by a model, preparation included, that never saw it.

    The confusion matrix over all folds is written under ``target``.
    """
    target = target or output_path(spark, "delay_out_of_fold")
    flights = late_flights(spark, folder, NUMBERS + CATEGORIES, ["dep_delay"])
    data = cut_lineage(stratified_folds(flights, "label", "flight_id", FOLDS, seed))
    scored = EV.out_of_fold(logistic(NUMBERS, CATEGORIES, maxIter=50), data).select(
        "flight_id", "fold", "label", vector_to_array("probability")[1].alias("probability"), F.col("prediction").cast("int")
    )
    scored = cut_lineage(scored)
    EV.confusion(scored).write.mode("overwrite").parquet(f"{target}/confusion")
    return scored


def delay_term_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Loss of pseudo R squared of a logistic model of late arrival when a term is left out.

    The row 'none' holds the full model.
    """
    data = cut_lineage(late_flights(spark, folder, list(TERMS), ["dep_delay", "taxi_out"]))

    def explained(without: str | None) -> float:
        kept = [t for t in TERMS if t != without]
        model = logistic([t for t in kept if not TERMS[t]], [t for t in kept if TERMS[t]], maxIter=500, tol=1e-10).fit(data)
        return float(pseudo_r2(model.transform(data).select("label", vector_to_array("probability")[1].alias("p")), "label", "p"))

    full = explained(None)
    parts = {t: explained(t) for t in TERMS}
    rows = [("none", full, 0.0), *((t, r2, full - r2) for t, r2 in parts.items())]
    return spark.createDataFrame(rows, "term string, pseudo_r2 double, importance double")
