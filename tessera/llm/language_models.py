"""A Katz backoff language model learned from and applied to a corpus.

A word seen after its history keeps a Good-Turing discounted share of that history's count.
The share taken away goes to all other words in proportion to their frequency, by a weight
that makes the probabilities after every history add up to one exactly.  Every word is a
history of its own, and so is the start of a text.

Texts are encoded once, in blocks.  Each block asks for the counts of its distinct words, then
for those of its distinct word pairs, and adds up the probabilities of its texts itself.  Words
are counted in partitions by word, pairs in partitions by history.  Pairs of a frequent history
are spread over all partitions, so that none overfills; what its backoff weight needs is then
summed for all blocks at once.  There are at most ``SHARE`` such histories.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import Scratch, stored
from tessera.llm.words import ODD, in_part, mix, word_hashes
from tessera.session import ship_by_value
from tessera.sources.tables import load

# A history is frequent if at least one training token in so many is that word.
SHARE = 1 << 14
LARGEST_DISCOUNTED = 5
TOKENS_PER_PART = 1 << 22
END = np.uint64(xxhash.xxh3_64_intdigest(b" end"))
# Numbers of histories: those of frequent ones are negative.  Words start at 2.
UNKNOWN, START = 0, -1
# Of the pairs seen after a history: how many were seen once, ... six times; the summed counts
# of those seen more than five times; and the summed counts, plus one each, of their words.
SUMS = [*(f"seen_{n}" for n in range(1, LARGEST_DISCOUNTED + 2)), "undiscounted", "words"]
BLOCK = "block long, tokens long, learned long, texts long, ids binary, train binary, sizes binary, words binary, places binary"
ANSWER = "block long, step int, part int, first binary, second binary"


def squeeze(values: np.ndarray) -> bytes:
    """Whole numbers compressed byte by byte: all lowest bytes first, all highest last."""
    planes = np.ascontiguousarray(values.astype(np.int64, copy=False)).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def restore(data: bytes) -> np.ndarray:
    """The numbers that :func:`squeeze` compressed."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def encode(docs: DataFrame) -> DataFrame:
    """Blocks of whole texts of (doc_id, text, train): distinct words, most frequent first, and each token's place among them."""

    def block(number: int, ids: list[int], train: list[bool], texts: list[np.ndarray]) -> pd.DataFrame:
        sizes, learns = np.array([len(text) for text in texts]), np.array(train, bool)
        words, places, counts = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
        order = (-counts).argsort(kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        arrays = (np.array(ids), learns, sizes, words[order].view(np.int64), rank[places])
        row = (number, sizes.sum(), sizes[learns].sum(), learns.sum(), *map(squeeze, arrays))
        return pd.DataFrame([row], columns=[field.split()[0] for field in BLOCK.split(", ")])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, size, held = TaskContext.get().partitionId() << 32, 0, ([], [], [])
        for batch in batches:
            for row in zip(batch["doc_id"], batch["train"], batch["text"], strict=True):
                text = np.append(word_hashes(row[2]), END)
                for column, value in zip(held, (row[0], row[1], text), strict=True):
                    column.append(value)
                size += len(text)
                if size >= TOKENS_PER_PART:
                    yield block(number, *held)
                    number, size, held = number + 1, 0, ([], [], [])
        if size:
            yield block(number, *held)

    return docs.select("doc_id", "text", "train").mapInPandas(pack, BLOCK)


def joined(batches: Iterator[pd.DataFrame], columns: list[str]) -> tuple[pd.DataFrame, np.ndarray, list[np.ndarray]]:
    """The rows of one partition, where each one's numbers end, and the numbers of ``columns``."""
    rows = pd.concat([pd.DataFrame({"block": [], "part": []}), *batches])
    arrays = [[restore(data) for data in rows[c]] if len(rows) else [] for c in columns]
    ends = np.cumsum([len(a) for a in arrays[0]], dtype=np.int64)
    return rows, ends, [np.concatenate([np.empty(0, np.int64), *own]) for own in arrays]


def count_words(blocks: DataFrame, parts: int) -> DataFrame:
    """For each block the numbers and training counts of its words, and in ``known`` how many words were learned."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                words, train = restore(row.words).view(np.uint64), np.repeat(restore(row.train), restore(row.sizes))
                counts = np.bincount(restore(row.places), train, len(words))
                to = (words % np.uint64(parts)).astype(np.int64)
                order = np.lexsort((words, to))
                edges = np.searchsorted(to[order], np.arange(parts + 1))
                own = [(p, order[a:b]) for p, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                yield pd.DataFrame([(row.block, p, squeeze(words[at].view(np.int64)), squeeze(counts[at])) for p, at in own], columns=["block", "part", "word", "n"])

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, ends, (words, n) = joined(batches, ["word", "n"])
        if not len(rows):
            return
        distinct, at = np.unique(words, return_inverse=True)
        counts = np.bincount(at, n, len(distinct)).astype(np.int64)
        # Frequent words get small numbers, which compress well.
        number = np.empty(len(distinct), np.int64)
        number[(-counts).argsort(kind="stable")] = np.arange(len(distinct)) * parts + int(rows["part"].iloc[0]) + 2
        number[counts == 0] = UNKNOWN
        known = (counts > 0).sum()
        for block, part, own in zip(rows["block"], rows["part"], np.split(at, ends[:-1]), strict=True):
            yield pd.DataFrame({"block": [block], "step": 0, "part": part, "first": [squeeze(number[own])], "second": [squeeze(counts[own])], "known": known})
            known = 0

    asked = blocks.select("block", "train", "sizes", "words", "places").mapInPandas(ask, "block long, part int, word binary, n binary")
    return asked.repartitionById(parts, F.col("part")).mapInPandas(answer, ANSWER + ", known long")


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct ``values`` and each one's place among them, as ``np.unique`` but in less memory."""
    order = values.argsort()
    values = values[order]
    first = np.append(True, values[1:] != values[:-1])[: len(values)]
    at = np.empty(len(values), np.int32)
    at[order] = first.cumsum(dtype=np.int32) - 1
    return values[first], at


class Pairs:
    """The distinct word pairs of a block, and the order in which it asks for their counts."""

    def __init__(self, block: pd.Series, answers: pd.DataFrame, parts: int, learned: int, texts: int):
        words, own = restore(block["words"]).view(np.uint64), answers[answers["step"] == 0].sort_values("part")
        order, number, self.counts = np.lexsort((words, words % np.uint64(parts))), np.full(len(words) + 1, START), np.full(len(words) + 1, texts)
        number[order] = np.concatenate([restore(data) for data in own["first"]])
        self.counts[order] = np.concatenate([restore(data) for data in own["second"]])
        number = np.where((self.counts * SHARE >= learned) & (number > 0), -number, number)
        # A block holds some million tokens; several tasks do so at once, hence short numbers for each.
        self.sizes, self.places = restore(block["sizes"]), restore(block["places"]).astype(np.int32)
        keys = np.roll(self.places, 1).astype(np.int64)
        keys[self.sizes.cumsum() - self.sizes] = len(words)
        keys *= len(words) + 1
        keys += self.places
        keys, self.at = numbered(keys)
        self.before, self.word = (half.astype(np.int32) for half in np.divmod(keys, len(words) + 1))
        del keys
        self.history, self.number = number[self.before], np.abs(number[self.word])
        to = self.history.astype(np.uint64)
        frequent = self.history < 0
        to[frequent] ^= self.number[frequent].astype(np.uint64) * ODD
        to = (mix(to) % np.uint64(parts)).astype(np.min_scalar_type(parts))
        # Nothing was learned after unknown words.
        to[self.history == UNKNOWN] = parts
        self.order = to.argsort(kind="stable").astype(np.int32)
        self.edges = np.searchsorted(to[self.order], np.arange(parts + 1))
        self.order = self.order[: self.edges[-1]]


def backed_off(counts: np.ndarray, history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where unseen pairs of infrequent histories are, and which of them are the first of their history."""
    at = np.flatnonzero((counts == 0) & (history > 0))
    return at, np.diff(history[at], prepend=0) != 0


def count_pairs(blocks: DataFrame, words: DataFrame, parts: int, learned: int, texts: int) -> DataFrame:
    """For each block the training counts of its pairs, with ``SUMS`` of infrequent histories where it has unseen ones.

    Rows without a block hold parts of the ``SUMS`` of frequent histories, and of all together as ``UNKNOWN``.
    """

    def ask(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        pairs = Pairs(block.iloc[0], answers, parts, learned, texts)
        train = np.repeat(restore(block["train"].iloc[0]), pairs.sizes)
        arrays = {"history": pairs.history, "word": pairs.number, "words": pairs.counts[pairs.word], "n": np.bincount(pairs.at, train, len(pairs.word))}
        rows = [
            (block["block"].iloc[0], p, *(squeeze(values[pairs.order[a:b]]) for values in arrays.values()))
            for p, (a, b) in enumerate(zip(pairs.edges, pairs.edges[1:])) if a < b
        ]
        return pd.DataFrame(rows, columns=["block", "part", *arrays])

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, ends, (history, word, words, n) = joined(batches, ["history", "word", "words", "n"])
        if not len(rows):
            return
        _, first, at = np.unique(mix(history.astype(np.uint64) * ODD ^ mix(word)), return_index=True, return_inverse=True)
        counts = np.bincount(at, n, len(first)).astype(np.int64)
        histories, own = np.unique(history, return_inverse=True)
        weights = [*(counts == k for k in range(1, LARGEST_DISCOUNTED + 2)), counts * (counts > LARGEST_DISCOUNTED), (words[first] + 1) * (counts > 0)]
        sums = np.stack([np.bincount(own[first], w, len(histories)) for w in weights], axis=1).astype(np.int64)
        shared = pd.DataFrame(np.vstack([sums.sum(axis=0), sums[histories < 0]]), columns=SUMS)
        yield shared.assign(block=None, step=1, part=None, first=None, second=None, history=[UNKNOWN, *histories[histories < 0]])
        for block, part, a, b in zip(rows["block"], rows["part"], [0, *ends], ends):
            found = counts[at[a:b]]
            unseen, new = backed_off(found, history[a:b])
            needed = sums[own[a:b][unseen[new]]]
            yield pd.DataFrame({"block": [block], "step": 1, "part": part, "first": [squeeze(found)], "second": [squeeze(needed.ravel())], "history": None} | dict.fromkeys(SUMS))

    asked = blocks.groupBy("block").cogroup(words.groupBy("block")).applyInPandas(ask, "block long, part int, history binary, word binary, words binary, n binary")
    return asked.repartitionById(parts, F.col("part")).mapInPandas(answer, ANSWER + ", history long, " + ", ".join(f"{c} long" for c in SUMS))


def discounts(pairs_seen: np.ndarray) -> np.ndarray:
    """Factors for counts 0 to 5, from how many n-grams were seen 0, 1, ... 6 times.

    Katz's formula; where too few n-grams were seen for it, half a count is taken off.
    """
    k, out = LARGEST_DISCOUNTED, np.ones(LARGEST_DISCOUNTED + 1)
    for r in range(1, k + 1):
        with np.errstate(divide="ignore", invalid="ignore"):
            common = (k + 1) * pairs_seen[k + 1] / pairs_seen[1]
            factor = ((r + 1) * pairs_seen[r + 1] / (r * pairs_seen[r]) - common) / (1 - common)
        out[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return out


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of each text of (doc_id, text).

    The model learns from the rows where ``train`` is true.  ``score`` is the log10
    probability of the text and its end, ``base_score`` that under add-one word frequencies.
    Null and blank texts consist of their end alone.  Without training rows all words are
    unknown and equally likely.  Ids are unique; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    blocks = scratch.stored(encode(docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"))))
    total, learned, texts = (int(n or 0) for n in blocks.agg(F.sum("tokens"), F.sum("learned"), F.sum("texts")).first())
    parts = max(1, -(-total // TOKENS_PER_PART))
    words = scratch.stored(count_words(blocks, parts))
    mass = learned + int(words.agg(F.sum("known")).first()[0] or 0) + 1
    words = words.drop("known")
    pairs = scratch.stored(count_pairs(blocks, words, parts, learned, texts))
    shared = pairs.where("block is null").groupBy("history").agg(*(F.sum(c).alias(c) for c in SUMS)).toPandas().set_index("history").sort_index()
    factors = discounts(np.append(0, shared.loc[UNKNOWN, SUMS[:-2]]) if len(shared) else np.zeros(LARGEST_DISCOUNTED + 2))
    frequent = shared.index.to_numpy(np.int64), shared.to_numpy(np.int64)

    def weight(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Backoff weights of histories; one count more than seen is left over."""
        kept = sums[:, :LARGEST_DISCOUNTED] @ (factors * np.arange(LARGEST_DISCOUNTED + 1))[1:] + sums[:, -2]
        return (1 - kept / (counts + 1)) / (1 - sums[:, -1] / mass)

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        pairs, own = Pairs(block.iloc[0], answers, parts, learned, texts), answers[answers["step"] == 1].sort_values("part")
        n, backoff, after = np.zeros(len(pairs.word), np.int64), np.ones(len(pairs.word)), pairs.counts[pairs.before]
        if len(own):
            n[pairs.order] = np.concatenate([restore(data) for data in own["first"]])
            sums = np.concatenate([restore(data) for data in own["second"]]).reshape(-1, len(SUMS))
            unseen, new = backed_off(n[pairs.order], pairs.history[pairs.order])
            unseen = pairs.order[unseen]
            backoff[unseen] = weight(sums[new.cumsum() - 1], after[unseen])
            unseen = np.flatnonzero((n == 0) & (pairs.history < 0))
            at = np.searchsorted(frequent[0], pairs.history[unseen])
            seen = frequent[0][at] == pairs.history[unseen]
            backoff[unseen[seen]] = weight(frequent[1][at[seen]], after[unseen[seen]])
        base = (pairs.counts + 1) / mass
        kept = np.where(n > LARGEST_DISCOUNTED, 1.0, factors[np.minimum(n, LARGEST_DISCOUNTED)]) * n / (after + 1)
        chance = np.log10(np.where(n > 0, kept, backoff * base[pairs.word]))
        doc = np.repeat(np.arange(len(pairs.sizes)), pairs.sizes)
        values = {"n_known": (pairs.counts > 0, pairs.places), "base_score": (np.log10(base), pairs.places), "score": (chance, pairs.at)}
        out = {name: np.bincount(doc, v[at], len(pairs.sizes)) for name, (v, at) in values.items()}
        return pd.DataFrame({"doc_id": restore(block["ids"].iloc[0]), "n_tokens": pairs.sizes, **out}).astype({"n_known": "int64"})

    answers = words.unionByName(pairs.where("block is not null").select(words.columns))
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    summed = stored(scored.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score"))))
    scratch.delete()
    return summed.withColumn("train_tokens", F.lit(learned).cast("long"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, learned from six sevenths of them."""
    held_out = in_part("doc_id", 7, 2)
    return score_texts(load(spark, folder, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


ship_by_value(sys.modules[__name__])
