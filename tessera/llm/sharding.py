"""A reproducible shuffle of a corpus into equal shards.

Rows are numbered by key, and a keyed Feistel network permutes the numbers.
Where the permuted number falls outside the corpus it is permuted again (cycle
walking), so the result is a permutation of exactly the row numbers.  Shard and
slot follow from it by division: any row's place can be computed from its number
and the seed, without a sort by random keys.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import ODD, mix
from tessera.operators.relational import global_rank
from tessera.session import ship_by_value
from tessera.sources.tables import load

ROUNDS = 6


def feistel(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """The place of each of ``numbers`` (0 to ``total`` - 1) in the seeded shuffle."""
    half = max(1, ((total - 1).bit_length() + 1) // 2)
    width, mask = np.uint64(half), np.uint64((1 << half) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * ODD + np.uint64(seed % 2**63))
    out = np.asarray(numbers, np.uint64).copy()
    outside = np.ones(len(out), bool)
    while outside.any():
        x = out[outside]
        left, right = x >> width, x & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        out[outside] = (left << width) | right
        outside = out >= np.uint64(total)
    return out.astype(np.int64)


def shuffle_into_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: shard sizes differ by one row at most.

    Slots of a shard run from 0 without gaps.  The placement depends on the order
    of ``key``, the row count and the seed alone.  Rows with a repeated or null key
    are all placed; they are numbered by their remaining columns.  An empty table
    gives an empty result.  The columns ``shard`` and ``slot`` are replaced if
    present.
    """
    rows = rows.drop("shard", "slot")
    order = [key, *(c for c in rows.columns if c != key)]
    ranked = global_rank(rows, order, "_row")
    total = rows.count()

    @F.pandas_udf("long")
    def place(row: pd.Series) -> pd.Series:
        return pd.Series(feistel(row.to_numpy() - 1, total, seed))

    return (
        ranked.withColumn("_place", place("_row"))
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / F.lit(shards)).cast("long"))
        .drop("_row", "_place")
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot among 24 shards of equal row counts.

    A null text has size 8 and checksum 0.  Copies of a text are placed
    independently, so no group of copies can overfill a shard.
    """
    docs = load(spark, folder, "documents")
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return shuffle_into_shards(sized, "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


ship_by_value(sys.modules[__name__])
