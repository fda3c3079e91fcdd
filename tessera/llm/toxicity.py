"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that look-alike letters and digits written for letters match
the plain spelling.  An Aho-Corasick automaton then finds all lexicon terms and exception
phrases in one pass over the whole text.  A term matches at the start of a word, so a stem
covers its inflected and compound forms.  A term inside an exception phrase does not count.  The weights found, as a sum and relative to the text's length, give a probability
by a logistic curve.  Terms, phrases and curve are learned from labelled texts.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import in_part
from tessera.session import cut_lineage, ship_by_value
from tessera.sources.tables import load

# Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = {
    "а": "a", "в": "b", "е": "e", "ё": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "с": "c", "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ɡ": "g", "ո": "n",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
# Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Full-width letters stand for the ASCII ones.
FOLD = str.maketrans(HOMOGLYPHS | SUBSTITUTES | {chr(0xFF41 + k): chr(97 + k) for k in range(26)})
WORD = re.compile(r"[^\W\d_]+")
TRAINING_ROWS = 20_000


def fold(text: str | None) -> str:
    """Lower case with homoglyphs and substituted digits as plain letters."""
    return (text or "").lower().translate(FOLD)


@dataclass
class Lexicon:
    """Term weights, exception phrases, and intercept and slopes of the score."""

    terms: dict[str, float]
    exceptions: set[str]
    curve: tuple[float, float, float] = (-2.0, 1.0, 0.0)

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        if self.terms or self.exceptions:
            found.make_automaton()
        return found


def matched(text: str | None, automaton) -> tuple[float, float]:
    """Weight of the terms found, as a sum and per square root of a hundred words."""
    text = fold(text)
    if not len(automaton):
        return 0.0, 0.0
    terms, excused = [], []
    for end, (size, weight) in automaton.iter(text):
        start, end = end - size + 1, end + 1
        if start and text[start - 1].isalpha() or weight is None and text[end : end + 1].isalpha():
            continue
        (excused if weight is None else terms).append((start, end, weight))
    if excused:
        covered = np.zeros(len(text), bool)
        for start, end, _ in excused:
            covered[start:end] = True
        terms = [t for t in terms if not covered[t[0]]]
    total = sum(weight for *_, weight in terms)
    return total, total / max(1.0, (len(text) / 600) ** 0.5)


def _counted(sample: DataFrame, pick) -> pd.DataFrame:
    """In how many toxic and clean texts each item of ``pick(words)`` occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                seen[toxic].update(set(pick(WORD.findall(fold(text)))))
        if items := list(seen[0] | seen[1]):
            yield pd.DataFrame({"item": items, "toxic": [seen[1][x] for x in items], "clean": [seen[0][x] for x in items]})

    sums = sample.mapInPandas(count, "item string, toxic long, clean long").groupBy("item")
    return sums.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def stems(words: list[str]) -> Iterator[str]:
    """All beginnings of at least four letters, and shorter words whole."""
    for word in set(words):
        yield word[:4]
        for end in range(5, len(word) + 1):
            yield word[:end]


def simplest(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Weights of the stems that say most, from (toxic texts, weight) of each.

    A stem gives way to a longer one that occurs in nearly all of its texts, and to a
    shorter one whose weight is about as high.
    """
    specific = set(found)
    for stem, (texts, _) in found.items():
        if stem[:-1] in found and texts >= 0.95 * found[stem[:-1]][0]:
            specific.discard(stem[:-1])
    return {
        stem: found[stem][1] for stem in specific
        if not any(stem[:end] in specific and found[stem[:end]][1] > found[stem][1] - 1 for end in range(1, len(stem)))
    }


def fit(labelled: DataFrame, surprise: float = 12.0) -> Lexicon:
    """Learn from labelled texts (doc_id, text, toxic).

    A stem is listed if chance alone would put it into so many toxic texts with a
    probability below exp(-``surprise``); its weight is its log odds.  A two-word phrase with a
    listed stem is an exception if clean texts hold it as often as toxic ones do.
    Without labels of both kinds the lexicon is empty.
    """
    sample = labelled.where("toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    sample = cut_lineage(sample)
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return Lexicon({}, set())
    share = bad / (bad + good)
    n = F.col("toxic") + F.col("clean")
    # The relative entropy bound on the binomial tail.
    excess = F.col("toxic") * F.log(F.col("toxic") / (n * share))
    excess += F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - share)))).otherwise(0.0)
    unusual = _counted(sample, stems).where((F.col("toxic") > n * share) & (excess > surprise))
    odds = F.log((F.col("toxic") + 0.5) / (bad + 1)) - F.log((F.col("clean") + 0.5) / (good + 1))
    listed = unusual.select("item", "toxic", odds.alias("w")).where("w > 0").collect()
    terms = simplest({r["item"]: (r["toxic"], r["w"]) for r in listed})
    heads = tuple(terms)

    def phrases(words: list[str]) -> list[str]:
        return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False) if a.startswith(heads) or b.startswith(heads)]

    common = _counted(sample, phrases).where(f"clean >= 5 and clean / {good} >= toxic / {bad}")
    lexicon = Lexicon(terms, {r["item"] for r in common.select("item").collect()})
    found = sample.select("toxic", rating(sample.sparkSession, lexicon)("text").alias("r")).select("toxic", "r.total", "r.density").toPandas()
    x = np.column_stack([np.ones(len(found)), found["total"], found["density"]])
    lexicon.curve = tuple(_logistic(x, found["toxic"].to_numpy(float)))
    return lexicon


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a ridge logistic regression, by Newton steps."""
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge * np.eye(len(beta)), x.T @ (y - p) - ridge * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def rating(spark: SparkSession, lexicon: Lexicon):
    """A function from a text column to its (score, total, density)."""
    shared = spark.sparkContext.broadcast((lexicon.terms, lexicon.exceptions, lexicon.curve))

    @F.pandas_udf("score double, total double, density double")
    def rate(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(*shared.value)
        automaton, (base, by_total, by_density) = lexicon.automaton(), lexicon.curve
        for batch in texts:
            found = np.array([matched(text, automaton) for text in batch], float).reshape(-1, 2)
            z = base + by_total * found[:, 0] + by_density * found[:, 1]
            yield pd.DataFrame({"score": 1 / (1 + np.exp(-np.clip(z, -30, 30))), "total": found[:, 0], "density": found[:, 1]})

    return rate


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``total`` and ``density`` of each text.

    Whole texts count.  Null and empty texts score as texts without any term; repeated
    rows score alike; other columns are dropped.
    """
    return docs.select("doc_id", rating(docs.sparkSession, lexicon)("text").alias("_r")).select("doc_id", "_r.*")


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, none of them held out."""
    known = labels.where(~in_part("doc_id", 4, 2) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    scored = score(docs, fit(labelled_sample(docs, labels)))
    return scored.select(
        "doc_id", in_part("doc_id", 4, 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


ship_by_value(sys.modules[__name__])
