"""Language identification by error-correcting output codes.

Every language has a codeword of +1 and -1.  One binary classifier of character
n-grams per position says which half of the languages a text looks like; the language
whose codeword loses least against those answers wins.  A few wrong answers leave the
right codeword nearest.  The classifiers are naive Bayes ratios over n-gram counts, so
training is one aggregation over all labelled rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import ODD, in_part, mix
from tessera.session import ship_by_value
from tessera.sources.tables import load

FEATURES = 1 << 14
UNKNOWN = "und"


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the text's hashed 1- to 3-grams of letters, word edges included."""
    code = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ascii_letter = (code >= 97) & (code <= 122)
    code = np.where(ascii_letter | (code > 191), code, np.uint64(32))
    code = code[(code != 32) | np.concatenate([[True], code[:-1] != 32])]
    two = code[:-1] * ODD + code[1:]
    three = two[:-1] * ODD + code[2:]
    ids = np.concatenate([code, two, three])
    return np.bincount((mix(ids) >> np.uint64(50)).astype(np.int64), minlength=FEATURES)


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 per class, far apart from every other row.

    Up to six classes get the exhaustive code, in which every split of the classes
    occurs once; more get the best of many seeded random codes.
    """
    if classes < 2:
        return np.ones((classes, 1))
    if classes <= 6:
        splits = np.arange(1, 2 ** (classes - 1))
        return np.array([np.where(splits >> k & 1, 1.0, -1.0) for k in range(classes)])
    draw, width = np.random.default_rng(seed), int(np.ceil(15 * np.log2(classes)))
    codes = (np.where(draw.random((classes, width)) < 0.5, 1.0, -1.0) for _ in range(200))
    usable = (c[:, np.abs(c.sum(0)) < classes] for c in codes)
    return max(usable, key=lambda c: -np.max(c @ c.T - 2 * width * np.eye(classes)))


@dataclass
class LanguageCodes:
    """Fitted languages, their codewords and one column of n-gram weights per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def losses(self, text: str) -> np.ndarray:
        """Mean loss of each language's codeword against the classifiers' answers."""
        counts = ngram_counts(text)
        used = np.flatnonzero(counts)
        answers = counts[used] @ self.weights[used] / max(1.0, np.sqrt(counts[used].sum()))
        # A sure answer weighs more than a doubtful one: loss grows with the margin missed.
        return np.logaddexp(0, -self.codes * answers).mean(1)


def fit(labelled: DataFrame) -> LanguageCodes:
    """Fit on every row of ``labelled`` (text, lang) that has both.

    Languages count alike, however many rows each has.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                sums[lang] = sums.get(lang, 0) + ngram_counts(text)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "feature": np.arange(FEATURES), "n": total})

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = rows.mapInPandas(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    languages = sorted(table["lang"].unique())
    share = np.full((len(languages), FEATURES), 0.5)
    share[[languages.index(x) for x in table["lang"]], table["feature"].to_numpy(int)] += table["n"].to_numpy()
    share /= share.sum(1, keepdims=True)
    codes = codewords(len(languages))
    with np.errstate(divide="ignore", invalid="ignore"):
        side = [np.array([share[bit == s].mean(0) if (bit == s).any() else share.mean(0) for bit in codes.T]) for s in (1, -1)] if languages else [np.ones((1, FEATURES))] * 2
    return LanguageCodes(languages, codes, (np.log(side[0]) - np.log(side[1])).T)


def identify(docs: DataFrame, model: LanguageCodes, close: float = 0.1) -> DataFrame:
    """``docs`` (doc_id, text) with ``lang_pred``, ``score`` and ``ambiguous``.

    Whole texts are read.  ``score`` is the winner's share when every language weighs
    exp(-loss); ``ambiguous`` marks texts whose two best languages are within ``close`` of
    each other.  A null text or one without letters is ``und`` with score 0, as is every
    text if no language was fitted.  Repeated rows get equal results; other columns are
    dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.codes, model.weights))

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model, rows = LanguageCodes(*shared.value), []
        for text in texts:
            if not model.languages or not text or not any(map(str.isalpha, text)):
                rows.append((UNKNOWN, 0.0, True))
                continue
            loss = model.losses(text)
            likely = np.exp(-10 * (loss - loss.min()))
            likely = np.sort(likely / likely.sum())[::-1]
            rows.append((model.languages[int(loss.argmin())], likely[0], len(likely) > 1 and likely[0] - likely[1] < close))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", predict("text").alias("_p")).select("doc_id", "_p.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = load(spark, folder, "documents")
    held_out = in_part("doc_id", 3, 1)
    found = identify(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


ship_by_value(sys.modules[__name__])
