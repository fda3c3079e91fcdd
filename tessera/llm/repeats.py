"""Removal of passages that repeat across documents.

A window of words can only repeat if its halves do.  The search therefore starts with short
windows and extends those that occur in more than one document to twice their length, until
the wanted length is reached.  At the first length one window per neighbourhood is enough:
each longer window is represented by the smallest hash among the short windows in it, and
equal windows choose the same one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.words import frames, window_hashes, word_hashes
from tessera.session import cut_lineage, ship_by_value
from tessera.sources.tables import load

SHORTEST = 20
SPACES = "[\\x20\\x09-\\x0D]+"
WORD = rb"[^\x20\x09-\x0D]+"


def lengths(window: int) -> list[int]:
    """Window lengths from the shortest to ``window``, each at most twice the one before."""
    out = [window]
    while out[0] >= 2 * SHORTEST:
        out.insert(0, -(-out[0] // 2))
    return out


def representatives(words: np.ndarray, short: int, long: int) -> np.ndarray:
    """For each ``long`` window the smallest hash of the ``short`` windows in it."""
    if len(words) < long:
        return np.empty(0, np.uint64)
    hashes = window_hashes(words, short)
    return np.lib.stride_tricks.sliding_window_view(hashes, long - short + 1).min(1)


def survivors(words: np.ndarray, level: int, widths: list[int], found: np.ndarray) -> np.ndarray:
    """Starts of the windows at ``level`` whose parts were ``found`` to repeat one level below."""
    below, width = widths[level - 1], widths[level]
    if level == 1:
        return np.flatnonzero(np.isin(representatives(words, below, width), found))
    repeats = np.isin(window_hashes(words, below), found)
    return np.flatnonzero(repeats[: len(repeats) - width + below] & repeats[width - below :])


def _in_several(rows: DataFrame) -> DataFrame:
    """Each hash that occurs in more than one document, with the first of them.

    Stored, so that the join with the rows can split those of a very common hash.
    """
    firsts = rows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return cut_lineage(firsts.where("first < last").select("hash", "first"))


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Documents (doc_id, text, starts) with windows that an earlier document holds too."""
    widths = lengths(window)

    def first_level(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def each() -> Iterator[tuple]:
            for batch in batches:
                for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                    words = word_hashes(text, lower=False)
                    hashes = representatives(words, widths[0], widths[1]) if len(widths) > 1 else window_hashes(words, window)
                    yield doc, np.unique(hashes).view(np.int64)

        return frames(each(), ["hash"])

    docs = docs.select("doc_id", "text").where("text is not null")
    rows, level = docs.mapInPandas(first_level, "hash long, doc_id long"), 0
    for level in range(1, len(widths)):
        shared = rows.select("hash", "doc_id").join(_in_several(rows).select("hash"), "hash")
        found = shared.groupBy("doc_id").agg(F.collect_set("hash").alias("found"))
        docs = stored(docs.select("doc_id", "text").join(found, "doc_id"))
        rows = docs.mapInPandas(_next_level(level, widths), "hash long, doc_id long, start int")
    if len(widths) == 1:
        rows = docs.withColumn("found", F.lit(None).cast("array<bigint>")).mapInPandas(_next_level(0, widths), "hash long, doc_id long, start int")
    again = rows.join(_in_several(rows), "hash").where("doc_id > first")
    return docs.select("doc_id", "text").join(again.groupBy("doc_id").agg(F.collect_set("start").alias("starts")), "doc_id")


def _next_level(level: int, widths: list[int]):
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def each() -> Iterator[tuple]:
            for batch in batches:
                for doc, text, found in zip(batch["doc_id"], batch["text"], batch["found"], strict=True):
                    words = word_hashes(text, lower=False)
                    hashes = window_hashes(words, widths[level])
                    starts = survivors(words, level, widths, np.asarray(found, np.int64).view(np.uint64)) if level else np.arange(len(hashes))
                    yield doc, hashes[starts].view(np.int64), starts

        return frames(each(), ["hash", "start"])

    return windows


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, n_removed, kept) of each document that loses words.

    A word goes if a run of ``window`` words around it also occurs in a document with a
    smaller id.  ``kept`` is the text without those words and the white space after them.
    Texts that are null, shorter than a window or without a repeat have no row, nor have
    repeats within one document.  Ids are unique.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import re

        for batch in batches:
            rows = []
            for doc, text, starts in zip(batch["doc_id"], batch["text"], batch["starts"], strict=True):
                raw = text.encode("utf-8", "surrogatepass")
                begins = np.fromiter((m.start() for m in re.finditer(WORD, raw)), np.int64)
                steps = np.zeros(len(begins) + 1, np.int64)
                np.add.at(steps, np.asarray(starts), 1)
                np.add.at(steps, np.asarray(starts) + window, -1)
                gone = steps.cumsum()[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
                places = [*begins, len(raw)]
                head = raw[: places[0]] if not gone[0] else b""
                kept = head + b"".join(raw[places[a] : places[b]] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((doc, int(gone.sum()), kept.decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_removed", "kept"])

    return repeated_windows(docs, window).mapInPandas(cut, "doc_id long, n_removed long, kept string")


def _words(text: str) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier documents, and a digest of the rest."""
    docs = load(spark, folder, "documents")
    digest = F.sha2(F.array_join("words", " "), 256)
    whole = docs.select("doc_id", _words("text").alias("words")).select("doc_id", F.size("words").cast("long").alias("n_words"), digest.alias("_all"))
    edited = without_repeats(docs).select("doc_id", "n_removed", _words("kept").alias("words")).select("doc_id", "n_removed", digest.alias("_kept"))
    return whole.join(edited, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("_kept", "_all").alias("kept_sha256")
    )


ship_by_value(sys.modules[__name__])
