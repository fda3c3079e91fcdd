"""Search for benchmark items inside documents by greedy string tiling.

Runs of five words that an item and a document share are seeds: only pairs with enough of
them are compared.  Tiling then marks the longest run of words that both still have
unmarked, again and again, down to five words.  Running Karp-Rabin hashes find the runs.
The share of the item's words that end up marked does not depend on the order of its
parts, so a passage whose sentences were moved around is found as well.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import window_hashes, word_hashes
from tessera.session import ship_by_value
from tessera.sources.tables import load

SEED = 5
BLOCK_BYTES = 64 << 20


def tiles(item: np.ndarray, text: np.ndarray, shortest: int = SEED) -> list[tuple[int, int, int]]:
    """(start in item, start in text, length) of the tiles, longest first, none overlapping."""
    found, used_item, used_text = [], np.zeros(len(item), bool), np.zeros(len(text), bool)

    def free(used: np.ndarray, width: int) -> np.ndarray:
        marks = np.concatenate([[0], used.cumsum()])
        return marks[width:] == marks[:-width]

    def common(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        a, b = window_hashes(item, width), window_hashes(text, width)
        at_b = np.flatnonzero(free(used_text, width))
        at_a = np.flatnonzero(free(used_item, width) & np.isin(a, b[at_b]))
        return at_a, a, at_b, b

    longest = min(len(item), len(text))
    while longest >= shortest and len(common(shortest)[0]):
        low, high = shortest, longest
        while low < high:  # shared runs have shared parts, so the longest is found by halving
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)[0]) else (low, middle - 1)
        longest = low
        at_a, a, at_b, b = common(longest)
        places: dict[int, list[int]] = {}
        wanted = np.isin(b[at_b], a[at_a])
        for place in at_b[wanted][::-1]:
            places.setdefault(int(b[place]), []).append(int(place))
        for start in at_a:
            if used_item[start : start + longest].any():
                continue
            options = places.get(int(a[start]), [])
            while options:
                place = options.pop()
                if not used_text[place : place + longest].any():
                    used_item[start : start + longest] = used_text[place : place + longest] = True
                    found.append((int(start), place, longest))
                    break
    return found


def _search(docs: DataFrame, items: pd.DataFrame, coverage: float) -> DataFrame:
    """Matches of one block of ``items`` (item_id, words), which every task holds."""
    words = [np.frombuffer(w, np.uint64) for w in items["words"]]
    grams = [np.unique(window_hashes(w, SEED)) for w in words]
    seeds, owners = np.concatenate(grams), np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    order = seeds.argsort(kind="stable")
    shared = docs.sparkSession.sparkContext.broadcast((items["item_id"].tolist(), words, seeds[order], owners[order]))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, words, seeds, owners = shared.value
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                own = word_hashes(text)
                hashes = window_hashes(own, SEED)
                at = np.minimum(np.searchsorted(seeds, hashes), len(seeds) - 1)
                hits = np.flatnonzero(seeds[at] == hashes)
                if not len(hits):
                    continue
                first, last = np.searchsorted(seeds, hashes[hits]), np.searchsorted(seeds, hashes[hits], "right")
                found: dict[int, list[int]] = {}
                for hit, a, b in zip(hits, first, last, strict=True):
                    for owner in owners[a:b]:
                        found.setdefault(int(owner), []).append(int(hit))
                for owner, places in found.items():
                    # Each seed in the item covers five of its words at most.
                    present = np.isin(window_hashes(words[owner], SEED), hashes[places]).sum()
                    if present * SEED < coverage * len(words[owner]):
                        continue
                    near = np.zeros(len(own) + 1, bool)
                    for k in range(SEED):
                        near[np.array(places) + k] = True
                    # Only words within seeds can be tiled; the others become one barrier each.
                    keep = near[:-1] | np.concatenate([[False], near[:-2]])
                    text_words = np.where(near[:-1], own, np.uint64(0))[keep]
                    marked = tiles(words[owner], text_words)
                    share = sum(length for *_, length in marked) / len(words[owner])
                    if share >= coverage:
                        rows.append((doc, ids[owner], share, len(marked)))
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "coverage", "tiles"])

    return docs.mapInPandas(compare, "doc_id long, item_id long, coverage double, tiles int")


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, item_id, coverage, tiles) where a document holds ``coverage`` of an item's words.

    Whole texts are searched, ignoring the case of A to Z.  Tasks hold the benchmark in
    blocks of about ``block_bytes``; a larger one takes more passes over the documents.
    Items of fewer than five words, null texts and empty tables match nothing.  Repeated
    rows of either table count once for each copy.
    """
    docs = docs.select("doc_id", "text")

    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: word_hashes(text).tobytes())

    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size * 8 // block_bytes))
    items = benchmark.select("item_id", hashed("text").alias("words"), F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block"))
    found = []
    for block in range(blocks):
        held = items.where((F.col("block") == block) & (F.length("words") >= 8 * SEED)).toPandas()
        if len(held):
            found.append(_search(docs, held, coverage))
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, coverage double, tiles int")
    return reduce(DataFrame.unionAll, found)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return contaminated(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


ship_by_value(sys.modules[__name__])
