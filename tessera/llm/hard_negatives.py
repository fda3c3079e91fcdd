"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Every anchor is scored against every row, a block of anchors against a block of rows at a
time.  Scores are exact inner products of whole numbers.  Several rows share one multiplication:
their components stand side by side in separate fields of one wide number, so one product
with an anchor's component serves them all, and so does the sum over the components.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.vectors import blocks, in_fixed_point, is_complete, matrix, usual_size
from tessera.operators.relational import top_n_per_group
from tessera.session import ship_by_value

# A double holds every whole number of up to 53 bits, and doubles multiply many times faster than integers.
WIDTH = 53
# Components are held to 28 bits, so that a score always fits 64.
LIMIT = 1 << 28
ANCHORS = 1 << 15
ROWS = 1 << 13
SEARCHES = 128


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The exact inner product of every row of ``anchors`` with every one of ``rows``, whole numbers both.

    Biases make all components positive, so that no field borrows from the next, and are
    taken out of the sums again.  Where one field alone needs more than a double holds,
    Python's whole numbers of any width are used.
    """
    size, bias_a, bias_r = anchors.shape[1], int(anchors.min()), int(rows.min())
    a, r = anchors - bias_a, rows - bias_r
    bits = max(1, (size * int(a.max()) * int(r.max())).bit_length())
    kind, fields = (float, WIDTH // bits) if bits <= WIDTH else (object, 8)
    padded = np.concatenate([r, np.zeros((-len(r) % fields, size), r.dtype)]).astype(kind)
    packed = sum(padded[k::fields] * kind(1 << bits * k) if kind is float else padded[k::fields] << bits * k for k in range(fields))
    sums = a.astype(kind) @ packed.T
    sums = sums.astype(np.int64) if kind is float else sums
    biased = np.stack([(sums >> bits * k) & ((1 << bits) - 1) for k in range(fields)], axis=2).reshape(len(a), -1)[:, : len(r)]
    # a.r = (a + A).(r + R) - R * sum(a) - A * sum(r) - size * A * R, with biases A and R
    return (biased + bias_r * a.sum(1)[:, None] + bias_a * r.sum(1) + size * bias_a * bias_r).astype(np.int64)


def best(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(line, column) of the up to ``n`` highest allowed ``scores`` of each line, the earlier columns on ties."""
    columns, lowest = scores.shape[1], int(scores.min())
    if (int(scores.max()) - lowest + 1) * columns >= 2**63:
        scores = scores.astype(object)
    # Score and column in one number, so that no two are equal; 0 is not allowed.
    order = np.where(allowed, (scores - lowest) * columns + np.arange(columns, 0, -1), 0)
    chosen = np.argpartition(order, max(columns - n, 0), axis=1)[:, -n:]
    lines = np.repeat(np.arange(len(scores)), chosen.shape[1])
    kept = order[lines, chosen.ravel()] > 0
    return lines[kept], chosen.ravel()[kept]


def search(rows: DataFrame, searches: pd.DataFrame, n: int, percent: tuple[int, int] | None = None) -> DataFrame:
    """The ``n`` rows of ``rows`` (id, label, x) with the highest score for each of ``searches``, ties by smaller id.

    ``searches`` has the anchors' ``anchor_id``, ``label`` and ``x``.  They look for other rows of
    the same label; with ``percent``, for rows of other labels whose score lies between these
    shares of the search's ``positive_score``.  Returns the searches' ids and scores with
    ``id``, ``score`` and ``pos``, from 1.
    """
    keys = [c for c in ("anchor_id", "positive_id", "positive_score") if c in searches]
    shared = rows.sparkSession.sparkContext.broadcast(searches.sort_values(keys, ignore_index=True))

    def scores_of(some: pd.DataFrame, block: pd.DataFrame, x: np.ndarray) -> pd.DataFrame:
        first = ~some["anchor_id"].duplicated().to_numpy()
        scores = inner_products(matrix(some["x"][first]), x)[first.cumsum() - 1]
        ids, allowed = block["id"].to_numpy(), some["label"].to_numpy()[:, None] == block["label"].to_numpy()
        if percent:
            low, high = ([share * p // 100 for p in map(int, some["positive_score"])] for share in (-percent[0], percent[1]))
            allowed = ~allowed & (scores >= -np.array(low)[:, None]) & (scores <= np.array(high)[:, None])
        else:
            allowed &= some["anchor_id"].to_numpy()[:, None] != ids
        lines, columns = best(scores, allowed, n)
        return some[keys].iloc[lines].assign(id=ids[columns], score=scores[lines, columns])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, found = shared.value, pd.DataFrame()
        if wanted.empty:
            return
        for block in blocks(batches, ROWS):
            block = block.sort_values("id", ignore_index=True)
            x = matrix(block["x"]).astype(np.int64)
            parts = [scores_of(wanted[k : k + SEARCHES], block, x) for k in range(0, len(wanted), SEARCHES)]
            ranked = pd.concat([found, *parts]).sort_values(["score", "id"], ascending=[False, True])
            found = ranked.groupby(keys, sort=False).head(n)
        if len(found):
            yield found

    schema = ", ".join(f"{c} long" for c in [*keys, "id", "score"])
    return top_n_per_group(rows.mapInPandas(scan, schema), keys, [F.desc("score"), "id"], n)


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """Hard negatives from ``embeddings`` (vec_id, embedding, label) for the rows where ``is_anchor`` holds.

    A row's score is its inner product with the anchor, of components floor(``scale`` * c).
    An anchor's positives are the ``positives`` other rows of its label with the highest
    scores; for each, the ``negatives`` best rows of other labels count whose score lies between
    ``percent`` of the positive's, so that they are hard but not likely to be positives
    themselves.  Ties go to the smaller ``vec_id``.  Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows with a null label or a vector that is null or has null or non-finite entries take no
    part, nor do vectors of another length than most.  Without anchors or rows the result is
    empty.  Ids are unique; other columns are ignored.

    Anchors are taken a bounded block at a time, and each block reads all rows twice.
    """
    usable = embeddings.where(is_complete("embedding") & F.col("label").isNotNull())
    x = in_fixed_point("embedding", scale, limit=LIMIT).cast("array<int>")
    rows = stored(usable.select(F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"), x.alias("x"), is_anchor.alias("anchor")))
    rows = rows.where(F.size("x") == usual_size(rows, "x"))
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    parts, found = -(-anchors.count() // ANCHORS), []
    for part in range(max(parts, 1)):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(max(parts, 1))) == part).withColumnRenamed("id", "anchor_id").toPandas()
        pairs = search(rows, own, positives).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        found.append(stored(search(rows, own.merge(pairs.toPandas(), on="anchor_id"), negatives, percent)))
    return reduce(DataFrame.unionAll, found).select(
        "anchor_id", "positive_id", F.col("pos").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


ship_by_value(sys.modules[__name__])
