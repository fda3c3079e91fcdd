"""Packing tokenised documents into training sequences of a fixed length.

How many sequences hold which mix of piece lengths is a linear program over the
length histogram: cover every length's count with as few configurations (length
mixes that fit one sequence) as possible.  It is solved by multiplicative weights:
lengths that lag behind get dearer, and a knapsack dynamic program finds the best
configurations at the current prices.  The solution is rounded, and what rounding leaves
is filled best fit first.  Prices also give a lower bound on the number of sequences;
the search is spared only where sequences filled one after the other already reach the
least number that can hold all tokens.  The histogram has one entry per length, so this
step does not grow with the corpus.  Pieces then find their sequence from their rank among
the pieces of their length.
"""

from __future__ import annotations

import json
import os
import sys
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage, ship_by_value
from tessera.sources.tables import load

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
STEPS = 2_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long, ids array<int>"


def byte_pair_encoder(path: str):
    """The byte-level BPE tokenizer of a ``tokenizers`` JSON file, run by tiktoken.

    Ids equal those of the ``tokenizers`` library, special tokens in the text included,
    at about a fifth of its time.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # Byte-level vocabularies write printable bytes as themselves, others from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """One row per piece of every document, numbered within its task and length."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_pair_encoder(tokenizer)
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*encoder.encode(text or "", allowed_special="all"), end_id], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                if len(ids) <= capacity:
                    cuts = [0, len(ids)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    own = ids[a:b]
                    rows.append((doc, piece, a, b - a, zlib.crc32(own.tobytes()), part, seen[b - a],
                                 own.astype(np.int32) if with_ids else None))
                    seen[b - a] += 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInPandas(encode, PIECES)


def knapsack(prices: np.ndarray) -> list[int]:
    """For each room 1..n the first length of the dearest mix that fits it (0: none)."""
    n = len(prices) - 1
    best, first = np.zeros(n + 1), np.zeros(n + 1, int)
    for room in range(1, n + 1):
        worth = best[room - 1 :: -1] + prices[1 : room + 1]
        k = int(worth.argmax())
        if worth[k] > best[room - 1]:
            best[room], first[room] = worth[k], k + 1
        else:
            best[room], first[room] = best[room - 1], -1
    return first.tolist()


def traced(first: list[int], room: int) -> list[int]:
    """The mix that :func:`knapsack` found for ``room``."""
    mix = []
    while room > 0 and first[room]:
        if first[room] > 0:
            mix.append(int(first[room]))
        room -= max(int(first[room]), 1)
    return mix


def cover(rows: np.ndarray, columns: np.ndarray, uses: np.ndarray, slack: float = 0.03) -> tuple[np.ndarray, np.ndarray]:
    """(amounts, prices): the least total of columns whose ``uses`` add up to at least 1 in every row, within ``slack``.

    The program is sparse: ``uses[i]`` is the entry of ``rows[i]`` and ``columns[i]``.  Rows that
    are covered little weigh most, exponentially, and all columns that are close to the best at
    these weights grow by the same factor.  After ``STEPS`` steps the solution covers every row
    too, at a somewhat larger total.
    """
    height, width = rows.max() + 1, columns.max() + 1

    def by_row(amounts: np.ndarray) -> np.ndarray:
        return np.bincount(rows, uses * amounts[columns], height)

    most = np.zeros(width)
    np.maximum.at(most, columns, uses)
    amounts = 1 / (most * width)
    goal, covered = np.log(height + 1) / slack, by_row(amounts)
    for _ in range(STEPS):
        weights = np.where(covered < goal, np.exp(covered.min() - covered), 0)
        worth = np.bincount(columns, uses * weights[rows], width)
        step = np.where(worth >= (1 - slack) * worth.max(), amounts, 0)
        gained = by_row(step)
        most_gained = gained.max()  # no row gains more than 1 at a time
        amounts, covered = amounts + step / most_gained, covered + gained / most_gained
        if covered.min() >= goal:
            break
    return amounts / covered.min(), weights


def fractional(counts: dict[int, int], capacity: int, gap: float = 0.02, rounds: int = 20) -> tuple[list[tuple[float, list[int]]], np.ndarray]:
    """((times, lengths) configurations that solve the linear program for ``counts``, price of each length).

    Ends when the solution is within ``gap`` of the lower bound that the prices prove.
    """
    lengths, need = np.array(sorted(counts)), np.array([counts[k] for k in sorted(counts)], float)
    prices, mixes, bound, at = np.zeros(capacity + 1), {}, 0.0, {int(k): i for i, k in enumerate(lengths)}
    prices[lengths] = lengths / capacity
    best = prices
    for _ in range(rounds):
        first, known = knapsack(np.where(prices > 0, prices, -1.0)), len(mixes)
        value = sum(prices[traced(first, capacity)])
        if need @ prices[lengths] / value > bound:
            bound, best = need @ prices[lengths] / value, prices / value
        for mix in ([int(k), *traced(first, capacity - int(k))] for k in lengths):
            mixes[tuple(sorted(mix))] = None
        if len(mixes) > known:
            entries = [(at[k], j, n / counts[k]) for j, mix in enumerate(mixes) for k, n in Counter(mix).items()]
            amounts, weights = cover(*(np.array(c) for c in zip(*entries, strict=True)))
        if amounts.sum() <= (1 + gap) * bound or len(mixes) == known:
            break
        prices = np.zeros(capacity + 1)
        prices[lengths] = weights / need
    return [(float(x), list(mix)) for x, mix in zip(amounts, mixes, strict=True)], best


def rounded(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Whole numbers of configurations near the solution of the linear program, for exactly ``counts``."""
    solution, prices = fractional(counts, capacity)
    left, found = Counter(counts), []

    def take(mix: list[int], most: float) -> None:
        need = Counter(mix)
        times = min(int(most), *(left[k] // n for k, n in need.items()))
        if times:
            found.append((times, mix))
            left.subtract({k: n * times for k, n in need.items()})

    for times, mix in sorted(solution, key=lambda s: -s[0]):
        take(mix, times + 0.5)
    while rest := {k: n for k, n in left.items() if n > 0}:
        # The dearest mix of what is left, then always the longest piece that still fits.
        own, mix = Counter(rest), []
        worth = np.full(capacity + 1, -1.0)
        worth[list(rest)] = prices[list(rest)]
        for length in [*traced(knapsack(worth), capacity), *(k for k in sorted(rest, reverse=True) for _ in range(min(rest[k], capacity // k)))]:
            if own[length] and sum(mix) + length <= capacity:
                mix.append(length)
                own[length] -= 1
        take(mix, 1 << 62)
    return found


def configurations(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """(times, lengths) configurations that hold exactly ``counts`` pieces of each length, as few as can be found.

    Sequences filled one after the other and the rounded solution of the program are compared,
    unless the former are as few as could hold all tokens.
    """
    quick = full_sequences(counts, capacity)
    least = -(-sum(length * n for length, n in counts.items()) // capacity)
    if sum(times for times, _ in quick) == least:
        return quick
    return min(quick, rounded(counts, capacity), key=lambda found: sum(times for times, _ in found))


def full_sequences(counts: dict[int, int], capacity: int, rounds: int = 24) -> list[tuple[int, list[int]]]:
    """Configurations for ``counts`` that leave no room, taken as they are found, and the rest best fit first."""
    left, found = np.zeros(capacity + 1, np.int64), []
    for length, n in counts.items():
        left[length] = n
    if left[capacity]:
        found.append((int(left[capacity]), [capacity]))
        left[capacity] = 0
    size, at_first = np.arange(capacity + 1), np.maximum(left, 1)
    weight = np.ones(capacity + 1)
    for turn in range(rounds):
        if not left.any():
            break
        # A length that lags behind the others gains weight; at equal weights a full
        # sequence is worth the same whatever it holds.
        weight *= np.exp(0.05 * left / at_first)
        weight /= weight.max()
        first = knapsack(np.where(left > 0, size * weight, -1.0))
        share = 2 if turn < rounds - 4 else 1
        for length in np.flatnonzero(left)[::-1]:
            mix, room = [int(length)], capacity - int(length)
            while room > 0 and first[room]:
                if first[room] > 0:
                    mix.append(int(first[room]))
                    room -= first[room]
                else:
                    room -= 1
            need = Counter(mix)
            times = min(int(left[k]) // n for k, n in need.items()) // share
            if times and sum(mix) == capacity:
                found.append((times, mix))
                for k, n in need.items():
                    left[k] -= n * times
    # What is left: the longest piece first, then always the longest that still fits.
    while left.any():
        mix, room, own = [], capacity, left.copy()
        while (fits := np.flatnonzero(own[: room + 1])).size:
            mix.append(int(fits[-1]))
            own[fits[-1]] -= 1
            room -= int(fits[-1])
        need = Counter(mix)
        times = min(int(left[k]) // n for k, n in need.items())
        found.append((times, mix))
        for k, n in need.items():
            left[k] -= n * times
    return found


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (of :func:`token_pieces`) with ``sequence_id`` and ``offset``."""
    pieces = cut_lineage(pieces)
    counted = pieces.groupBy("part", "length").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counted.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    counts = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    # slots[length]: where the ranks of that length go, as (first rank, first sequence, offset).
    slots: dict[int, list[tuple[int, int, int]]] = {}
    used, sequence = Counter(), 0
    for times, mix in configurations(counts, capacity):
        at = 0
        for length in mix:
            slots.setdefault(length, []).append((used[length], sequence, at))
            used[length] += times
            at += length
        sequence += times
    tables = {length: np.array(rows, np.int64).T for length, rows in slots.items()}
    shared = pieces.sparkSession.sparkContext.broadcast(tables)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for size, rows in length.groupby(length).indices.items():
            first, sequences, offsets = shared.value[size]
            own = rank.to_numpy()[rows]
            at = np.searchsorted(first, own, "right") - 1
            out[rows, 0], out[rows, 1] = sequences[at] + own - first[at], offsets[at]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    ranked = pieces.join(firsts, ["part", "length"]).withColumn("_to", place("length", F.col("_first") + F.col("nth")))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "_to.sequence_id", "_to.offset", "ids")


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2, with_ids: bool = False
) -> DataFrame:
    """Each piece of ``docs`` (doc_id, text) with its sequence and offset.

    A document's ids end in ``end_id``; only documents longer than ``capacity`` are
    cut, and then the first piece takes the remainder.  Null and empty texts are one
    piece holding ``end_id``; repeated rows are packed each on their own; an empty
    table packs into nothing.  Other columns are ignored.  ``with_ids`` adds the piece's
    token ids; ``ids`` is null otherwise.  ``tokenizer`` is a byte-level BPE file of the
    ``tokenizers`` library, by default the 50k one in ``$TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(docs, path, capacity, end_id, with_ids), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(load(spark, folder, "documents")).drop("ids")


ship_by_value(sys.modules[__name__])
