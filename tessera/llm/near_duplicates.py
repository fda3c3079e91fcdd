"""Near-duplicate documents by a chosen-path set similarity join.

A document's set holds its distinct word shingles.  Several independent trees branch the
documents: the smallest elements of a set under random orders choose its branches, so
similar sets tend to stay together.  Nodes with few documents are compared exhaustively;
crowded ones branch again, on longer paths and with as many branches as keep a pair at the
threshold together.  A pair of similarity 0.8 meets in some tree with a probability of
0.9998, a closer one more surely.

Close copies of each other stay crowded.  They are linked to the most similar of a few
leaders, in every node before any other comparison, so a group of copies needs about as many
comparisons as it has members.  Copies that are similar only to their original are linked to
the set in the middle of their node, which is the original.  Crowded nodes that still hold
more than one component branch on until few sets are outside the largest one; each of these
is compared with the closest of the others.
Short sketches rule out dissimilar pairs; every link is confirmed on full sets.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import Scratch, stored
from tessera.llm.words import ODD, mix, window_hashes, word_hashes
from tessera.operators.graph import connected_components
from tessera.session import cut_lineage, ship_by_value
from tessera.sources.tables import load

TREES = 16
# (elements, branches) of the paths below a crowded node, by level: 0.8 ** -3 is 2, 0.8 ** -6 is 4.
PATHS = [(3, 2), (6, 4)]
# All levels below: however many there are, a pair at the threshold stays together in 3 of 4 cases.
DEEPER = (3, 3)
TOKENS = 64
# Sets that are still together here agree in nearly all tokens.
LAST_LEVEL = TOKENS // DEEPER[0]
NODE_SIZE = 32
LEADERS = 8
SHARES = 16
ORDERS = 128
# Two sets of similarity 0.8 differ in 13 of 128 bits on average; beyond this is a chance of 1 in 10**9.
BITS_APART = 36


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words; a shorter text is one shingle."""
    words = word_hashes(text)
    return np.unique(window_hashes(words, min(width, len(words))))


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest element of each non-empty set under each of the random orders."""
    factors = mix(np.arange(1, ORDERS + 1, dtype=np.uint64) * ODD) | np.uint64(1)
    out = np.empty((len(sets), ORDERS), np.uint64)
    sizes = np.array([len(s) for s in sets])
    first = 0
    while first < len(sets):  # a block at a time stays in the processor's cache
        last = max(first + 1, first + int(np.searchsorted(sizes[first:].cumsum(), 1 << 16)))
        joined = np.concatenate(sets[first:last])
        starts = np.concatenate([[0], sizes[first : last - 1].cumsum()])
        for k, factor in enumerate(factors):
            out[first:last, k] = np.minimum.reduceat(joined * factor, starts)
        first = last
    return mix(out)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Set size, set key, 128-bit sketch and some smallest elements of each document's set."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, width) for text in batch["text"]]
            full = [k for k, s in enumerate(sets) if len(s)]
            out = pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets]})
            columns = {c: np.zeros(len(sets), np.int64) for c in ("key1", "key2", "bits1", "bits2")}
            tokens: list[np.ndarray | None] = [None] * len(sets)
            if full:
                low = minima([sets[k] for k in full])
                packed = np.packbits((low & np.uint64(1)).astype(bool), axis=1).view(np.int64)
                columns["bits1"][full], columns["bits2"][full] = packed[:, 0], packed[:, 1]
                for name, salt in (("key1", 1), ("key2", 2)):
                    columns[name][full] = [mix(sets[k] ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64) for k in full]
                branches = (low[:, :TOKENS] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                for k, own in zip(full, branches, strict=True):
                    tokens[k] = own
            yield out.assign(**columns, tokens=tokens)

    return docs.select("doc_id", "text").mapInPandas(
        sketch, "doc_id long, n_shingles long, key1 long, key2 long, bits1 long, bits2 long, tokens array<int>"
    )


def _path(level: int, branch: int, length: int) -> Column:
    """The elements of a set that choose its path, under orders that differ by node and branch."""
    steps = F.sequence(F.lit(0), F.lit(length - 1))
    return F.transform(
        steps, lambda k: F.get("tokens", F.pmod(F.xxhash64("node", F.lit(level), F.lit(branch), k), F.lit(TOKENS)).cast("int"))
    )


def shared(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """The ``rows`` (node, id, bits1, bits2) of nodes with several sets, and whether these are ``crowded``."""
    sizes = cut_lineage(rows.groupBy("node").agg((F.count("*") > NODE_SIZE).alias("crowded"), F.count("*").alias("n")).where("n > 1"))
    return scratch.stored(rows.join(sizes.drop("n"), "node"))


def branched(crowded: DataFrame, sets: DataFrame, level: int) -> DataFrame:
    """(id, bits1, bits2, node) of the nodes below the ``crowded`` ones."""
    length, branches = PATHS[level] if level < len(PATHS) else DEEPER
    below = F.explode(F.array(*(F.xxhash64("node", _path(level, k, length)) for k in range(branches))))
    return crowded.join(sets.select("id", "tokens"), "id").select("id", "bits1", "bits2", below.alias("node"))


def nodes(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, id, bits1, bits2, crowded): where each set is after the first levels, without lone ones."""
    rows = sets.select("id", "bits1", "bits2", F.posexplode(F.slice("tokens", 1, TREES)).alias("tree", "token"))
    rows, ended = rows.withColumn("node", F.xxhash64("tree", "token")).drop("tree", "token"), []
    for level in range(len(PATHS)):
        found = shared(rows, scratch)
        ended.append(found.where("not crowded"))
        rows = branched(found.where("crowded"), sets, level)
    ended.append(shared(rows, scratch))
    return reduce(DataFrame.unionByName, ended).select("node", "id", "bits1", "bits2", "crowded")


def leader_pairs(members: DataFrame) -> DataFrame:
    """Each set with the most similar of its node's leaders, as (a, b)."""
    own = F.struct("id", "bits1", "bits2")
    chosen = F.array(*(F.min_by(own, F.xxhash64("id", F.lit(k))) for k in range(LEADERS)))
    leaders = cut_lineage(members.groupBy("node").agg(F.array_distinct(chosen).alias("leaders")))
    apart = F.transform("leaders", lambda x: F.struct(
        (F.bit_count(x["bits1"].bitwiseXOR(F.col("bits1"))) + F.bit_count(x["bits2"].bitwiseXOR(F.col("bits2")))).alias("apart"),
        x["id"].alias("leader"), F.col("id").alias("self"),
    ))
    near = F.array_min(F.filter(apart, lambda x: (x["leader"] != x["self"]) & (x["apart"] <= BITS_APART)))
    pairs = members.join(leaders, "node").select("id", near["leader"].alias("leader")).where("leader is not null")
    return pairs.select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")).distinct()


def middle_pairs(members: DataFrame) -> DataFrame:
    """Each set with the one in the middle of its node, if that is of another component, as (a, b).

    The middle has the sketch closest to the bits that most sets of the node have.
    """
    # A sum counts two bits, one in each half.
    halves = {w: F.array(*(F.sum(F.shiftrightunsigned(w, k).bitwiseAND(F.lit(0x100000001))) for k in range(32))) for w in ("bits1", "bits2")}
    counts = members.groupBy("node").agg(F.count("*").alias("n"), *(c.alias(f"{w}_sums") for w, c in halves.items()))
    most = """aggregate(transform({}_sums, (s, k) -> shiftleft(if(2 * (s & 4294967295) > n, 1L, 0L), k)
        | shiftleft(if(2 * shiftrightunsigned(s, 32) > n, 1L, 0L), k + 32)), 0L, (x, y) -> x | y)"""
    usual = cut_lineage(counts.select("node", *(F.expr(most.format(w)).alias(f"{w}_usual") for w in halves)))
    apart = sum(F.bit_count(F.col(w).bitwiseXOR(F.col(f"{w}_usual"))) for w in halves)
    middle = F.min_by(F.struct(F.col("id").alias("middle"), F.col("component").alias("of")), F.struct(apart, "id"))
    middles = cut_lineage(members.join(usual, "node").groupBy("node").agg(middle.alias("m")).select("node", "m.*"))
    pairs = members.join(middles, "node").where("component <> of")
    return pairs.select(F.greatest("id", "middle").alias("a"), F.least("id", "middle").alias("b")).distinct()


def outsider_pairs(members: DataFrame, every: bool) -> tuple[DataFrame, DataFrame]:
    """(pairs, rest): likely pairs (a, b) of different components, and the members of nodes that have too many.

    A set outside the largest component of its node is paired with the closest ones of other
    components, one from each of ``SHARES`` random shares of the node.  A node has too many if
    more than ``NODE_SIZE`` sets are outside its largest component; with ``every`` no node is
    left out.  Outsiders are carried in lists, so that rows grow with the number of sets.
    """
    sizes = members.groupBy("node", "component").agg(F.count("*").alias("n")).groupBy("node")
    largest = cut_lineage(sizes.agg(F.max_by("component", "n").alias("largest"), (F.sum("n") - F.max("n")).alias("outside")))
    placed = members.join(largest, "node")
    few = placed if every else placed.where(F.col("outside") <= NODE_SIZE)
    nth = F.row_number().over(Window.partitionBy("node").orderBy("id")) - 1
    outsiders = few.where("component <> largest").withColumn("list", F.floor(nth / NODE_SIZE))
    lists = cut_lineage(outsiders.groupBy("node", "list").agg(F.collect_list(F.struct("id", "component", "bits1", "bits2")).alias("outsiders")))

    def closest(k: int) -> Column:
        other = F.get("outsiders", F.lit(k))
        apart = sum(F.bit_count(F.col(f"bits{w}").bitwiseXOR(other[f"bits{w}"])) for w in (1, 2))
        return F.min_by("id", F.when((F.col("component") != other["component"]) & (apart <= BITS_APART), apart))

    share = F.pmod(F.xxhash64("id"), F.lit(SHARES)).alias("share")
    found = few.select("node", "id", "component", "bits1", "bits2").join(lists, "node").groupBy("node", "list", share)
    found = found.agg(*(closest(k).alias(f"closest{k}") for k in range(NODE_SIZE)))
    near = F.explode(F.arrays_zip(F.col("outsiders.id").alias("one"), F.array(*(f"closest{k}" for k in range(NODE_SIZE))).alias("other")))
    ends = found.join(lists, ["node", "list"]).select(near.alias("p")).select("p.*").where("one is not null and other is not null")
    pairs = ends.select(F.greatest("one", "other").alias("a"), F.least("one", "other").alias("b")).distinct()
    return pairs, placed.where(F.lit(not every) & (F.col("outside") > NODE_SIZE)).drop("largest", "outside")


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets have at least ``percent`` similarity."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cached = lru_cache(4)(lambda text: shingles(text, width))
        for batch in batches:
            keep = []
            for one, other in zip(batch["text_a"], batch["text_b"], strict=True):
                x, y = shingles(one, width), cached(other)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]

    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return cut_lineage(both.select("a", "b", "text_a", "text_b").mapInPandas(compare, "a long, b long"))


def _components(links: DataFrame) -> DataFrame:
    """(id, component) of all linked sets."""
    ends = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    vertices = ends.select(F.explode(F.array("src", "dst")).alias("id"))
    return cut_lineage(connected_components(vertices, ends))


def unconnected(members: DataFrame, components: DataFrame, scratch: Scratch) -> DataFrame:
    """The members of nodes that hold more than one component, with their ``component``."""
    placed = members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = scratch.stored(placed)
    parts = placed.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(cut_lineage(parts.where("low < high").select("node")), "node")


def compared(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between the components within each node of at most ``NODE_SIZE`` sets."""
    one, other = members.alias("one"), members.alias("other")
    apart = [F.bit_count(F.col(f"one.bits{k}").bitwiseXOR(F.col(f"other.bits{k}"))) for k in (1, 2)]
    similar = (F.col("one.node") == F.col("other.node")) & (F.col("one.component") != F.col("other.component"))
    likely = one.join(other, similar & (apart[0] + apart[1] <= BITS_APART), "left_semi")
    rows = likely.join(texts.withColumnRenamed("doc_id", "id"), "id").select("node", "id", "component", "bits1", "bits2", "text")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cached: dict[int, np.ndarray] = {}
        every = (row for batch in batches for row in batch.itertuples(index=False))
        for _, group in groupby(every, key=lambda row: row.node):
            group, links = list(group), []
            sets = {row.id: cached[row.id] if row.id in cached else shingles(row.text, width) for row in group}
            cached = (cached if len(cached) < 2000 else {}) | sets
            for k, a in enumerate(group):
                for b in group[:k]:
                    apart = ((a.bits1 ^ b.bits1) & (2**64 - 1)).bit_count() + ((a.bits2 ^ b.bits2) & (2**64 - 1)).bit_count()
                    if a.component == b.component or apart > BITS_APART:
                        continue
                    x, y = sets[a.id], sets[b.id]
                    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                        continue
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    if 100 * both >= percent * (len(x) + len(y) - both):
                        links.append((a.id, b.id))
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    return cut_lineage(rows.repartition("node").sortWithinPartitions("node").mapInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document in ``docs`` (doc_id, text).

    Documents are linked if the Jaccard similarity of their shingle sets is at least
    ``percent``, 80 or more; a component is named by its smallest id, which is the one kept.
    Equal sets are one set to the search.  Null and blank texts have no shingle and stand
    alone.  Ids are unique; other columns are ignored.
    """
    all_sets = stored(sketches(docs, width))
    sets = all_sets.where("n_shingles > 0")
    classes = cut_lineage(sets.groupBy("key1", "key2").agg(F.min("doc_id").alias("id")))
    distinct = sets.join(classes.select(F.col("id").alias("doc_id")), "doc_id").withColumnRenamed("doc_id", "id")
    spark = docs.sparkSession
    levels, first, kept = Scratch(spark), Scratch(spark), Scratch(spark)
    members = first.stored(nodes(distinct, levels).distinct())
    levels.delete()
    texts = kept.stored(docs.select("doc_id", "text").join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"))

    links = confirmed(leader_pairs(members), texts, width, percent)
    current = Scratch(spark)
    apart = unconnected(members, _components(links), current)
    first.delete()
    links = links.unionAll(compared(apart.where("not crowded"), texts, width, percent))
    crowded, level = apart.where("crowded"), len(PATHS)
    while not crowded.isEmpty():
        links = links.unionAll(confirmed(middle_pairs(crowded), texts, width, percent))
        components, placed, below = _components(links), Scratch(spark), Scratch(spark)
        pairs, crowded = outsider_pairs(unconnected(crowded.drop("component"), components, placed), level > LAST_LEVEL)
        current.delete()
        links = links.unionAll(confirmed(pairs, texts, width, percent))
        if crowded.isEmpty():
            placed.delete()
            break
        crowded = unconnected(shared(branched(crowded, distinct, level).distinct(), below), components, below)
        placed.delete()
        current = below
        level += 1
    current.delete()
    kept.delete()
    components = _components(links)

    named = cut_lineage(classes.join(components, "id", "left").select("key1", "key2", F.coalesce("component", "id").alias("component_id")))
    placed = sets.select("doc_id", "n_shingles", "key1", "key2").join(named, ["key1", "key2"]).select("doc_id", "n_shingles", "component_id")
    alone = all_sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return placed.unionAll(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by shingles of four words."""
    return near_duplicates(load(spark, folder, "documents"), width=4)


ship_by_value(sys.modules[__name__])
