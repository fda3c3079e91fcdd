"""Document fingerprints by consistent weighted sampling.

Every term of a document is weighted, and hashes of the term alone fix its random
draws: two gamma variates and an offset.  From these and the weight follow a rank and a
quantised weight.  Terms are dealt into bins by hash, and each bin keeps the term of
lowest rank.  Two documents keep the same (term, quantised weight) in a bin with a
probability equal to their generalised Jaccard similarity, the sum of minimum weights over
the sum of maximum weights.  All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 64
WEIGHT = 63
SPACES = "[\\x20\\x09-\\x0D]+"


def _uniform(term: Column, draw: int) -> Column:
    """The term's ``draw``-th number between 0 and 1, exclusive."""
    return (F.shiftrightunsigned(F.xxhash64(term, F.lit(draw)), 11) + F.lit(0.5)) * F.lit(2.0**-53)


def _gamma(term: Column, draw: int) -> Column:
    """A Gamma(2, 1) variate of the term, from draws ``draw`` and the next."""
    return -F.log(_uniform(term, draw) * _uniform(term, draw + 1))


def _bins(codes: str) -> Column:
    return F.transform(codes, lambda c: c % BINS)


def weighted_samples(terms: DataFrame, keys: list[str]) -> DataFrame:
    """One int ``code`` per ``keys`` and occupied bin, from rows (keys, term long, weight).

    The low bits of a code are its bin.  A term may come more than once if its weight is
    the same each time; weights are positive.
    """
    term = F.col("term")
    drawn = terms.select(*keys, "term", "weight", _gamma(term, 1).alias("r"), F.log(_gamma(term, 3)).alias("c"), _uniform(term, 5).alias("b"))
    levels = drawn.select("*", F.floor(F.log("weight") / F.col("r") + F.col("b")).alias("level"))
    code = F.xxhash64("term", "level").bitwiseAND(F.lit(0xFFFFFFFF - BINS + 1)).bitwiseOR(F.pmod("term", F.lit(BINS)))
    ranked = levels.select(
        *keys, F.pmod("term", F.lit(BINS)).alias("bin"), code.alias("code"),
        (F.col("c") - F.col("r") * (F.col("level") - F.col("b") + 1)).alias("rank"),
    )
    return ranked.groupBy(*keys, "bin").agg(F.min_by("code", "rank").alias("code"))


def once(value: Column) -> Column:
    """``value`` itself, computed before anything that uses it; Spark may else compute it anew for each entry of a list."""
    return F.explode(F.array(value))


def word_pairs(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """Terms of a text: each word with the next one, weighing as many characters as the word has, 63 at most.

    The second, third ... occurrence of a pair are terms of their own.  So two texts share as
    much of a pair as the one that has it less often, and a frequent pair is not left to one bin.
    """
    words = texts.select(*keys, once(F.filter(F.split(text, SPACES), lambda w: w != "")).alias("words"))

    def pair(word: Column, i: Column) -> Column:  # its weight is kept in the low bits of its hash
        both = F.xxhash64(word, F.get(F.col("words"), i + 1))
        return both.bitwiseAND(F.lit(~WEIGHT)).bitwiseOR(F.least(F.length(word), F.lit(WEIGHT)))

    pairs = F.transform("words", pair)
    ordered = words.select(*keys, once(F.sort_array(pairs)).alias("pairs")).where(F.size("pairs") > 0)
    first = F.filter(F.sequence(F.lit(0), F.size("pairs") - 1), lambda i: (i == 0) | (F.get("pairs", i) != F.get("pairs", i - 1)))
    firsts = ordered.select(*keys, "pairs", once(first).alias("first"))
    times = F.transform("first", lambda i, k: F.struct(
        F.get("pairs", i).alias("pair"), (F.coalesce(F.get(F.col("first"), k + 1), F.size("pairs")) - i).alias("times")
    ))
    counted = firsts.select(*keys, F.explode(times).alias("t")).select(*keys, "t.pair", F.explode(F.sequence(F.lit(1), F.col("t.times"))).alias("nth"))
    return counted.select(*keys, F.xxhash64("pair", "nth").alias("term"), F.col("pair").bitwiseAND(F.lit(WEIGHT)).alias("weight"))


def likeness(a: str, b: str) -> Column:
    """Share of the occupied bins in which two code lists agree; 1 for two empty texts."""
    union = F.size(F.array_union(_bins(a), _bins(b)))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def as_text(codes: str) -> Column:
    """Codes as one string of 8 hexadecimal digits each, in bin order; empty without terms."""
    ordered = F.array_sort(F.transform(codes, lambda c: F.struct((c % BINS).alias("bin"), c.alias("code"))))
    return F.array_join(F.transform(ordered, lambda s: F.lower(F.lpad(F.hex(s["code"]), 8, "0"))), "")


def fingerprint(texts: DataFrame, columns: list[str]) -> DataFrame:
    """Code lists of the given text ``columns`` per ``doc_id``; null and empty texts have none.

    Ids are unique.  Equal texts get equal codes.
    """
    each = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.col(c).alias("text")) for k, c in enumerate(columns))))
    long = texts.select("doc_id", each.alias("t")).select("doc_id", "t.k", "t.text")
    samples = weighted_samples(word_pairs(long, ["doc_id", "k"], "text"), ["doc_id", "k"])
    return samples.groupBy("doc_id").agg(
        *(F.collect_list(F.when(F.col("k") == k, F.col("code"))).alias(c) for k, c in enumerate(columns))
    )
