"""Token counts of texts and of all their prefixes, for byte-level BPE tokenizers.

The tokens of a prefix are those of a shorter prefix and one more.  Which one is decided by
dynamic programming: of the vocabulary's tokens that end at a place, exactly one can follow
the last token of the prefix before it, because no merge of the tokenizer reaches across the
border between the two.  One pass over a word thus counts the tokens of all its prefixes, and
the counts of a text follow from those of its words.  Once stored, they tell how many tokens
any beginning of a text takes, and how much of a text fits a budget, without encoding again.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ship_by_value
from tessera.sources.tables import load

# How byte-level tokenizers split a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACES = regex.compile(r"\s{2,}")
LAST = sys.maxsize


def byte_letters() -> dict[int, int]:
    """For ``str.translate``: from the letters that vocabulary files write bytes as to these bytes.

    Printable bytes stand for themselves, the others are numbered from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {256 + k: b for k, b in enumerate(b for b in range(256) if b not in plain)}


class PrefixCounter:
    """Counts tokens as the tokenizer in the ``tokenizers`` JSON file at ``path`` does.

    Strings of special tokens inside a text are one token each.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, special = byte_letters(), [t["content"] for t in spec["added_tokens"]]
        # With no special token, a pattern that matches nowhere.
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        parts = {(a + b).translate(letters): (a.translate(letters), b.translate(letters)) for a, b in merges}
        self.rank = {token: k for k, token in enumerate(parts)}
        self.tokens = ahocorasick.Automaton()
        self.names = [*dict.fromkeys([*map(chr, range(256)), *parts])]
        for k, token in enumerate(self.names):
            self.tokens.add_word(token, (len(token), k))
        self.tokens.make_automaton()

        def edge(token: str, side: int) -> list[tuple[str, int]]:
            """The parts that stand at one side of ``token`` while it is built, each with the merge that ends it."""
            found, ends = [], LAST
            while True:
                found.append((token, ends))
                if token not in parts:
                    return found
                token, ends = parts[token][side], self.rank[token]

        self.left_edge, self.right_edge = lru_cache(None)(lambda t: edge(t, 0)), lru_cache(None)(lambda t: edge(t, 1))
        self.follows: dict[int, bool] = {}  # by the numbers of both tokens
        self.word = lru_cache(1 << 18)(self._word)

    def can_follow(self, after: str, token: str) -> bool:
        """Whether no merge joins the end of ``after`` with the start of ``token``.  Equal merges go from left to right."""
        for a, a_ends in self.right_edge(after):
            for b, b_ends in self.left_edge(token):
                rank = self.rank.get(a + b, LAST)
                if rank < a_ends and rank <= b_ends and rank != LAST:
                    return False
        return True

    def _word(self, word: str) -> list[int]:
        """Tokens of each prefix of ``word``, which the tokenizer does not split, from one character on."""
        raw = word.encode("utf-8", "surrogatepass").decode("latin-1")
        # One place more than there are characters: place -1 is the empty prefix.
        last, counts, follows = [0] * (len(raw) + 1), [0] * (len(raw) + 1), self.follows
        for end, (size, token) in self.tokens.iter(raw):
            if counts[end]:
                continue
            start = end - size
            if start >= 0:
                pair = last[start] + token
                if pair not in follows:
                    follows[pair] = self.can_follow(self.names[last[start] >> 20], self.names[token])
                if not follows[pair]:
                    continue
            last[end], counts[end] = token << 20, counts[start] + 1
        if len(raw) > len(word):
            ends = accumulate(len(c.encode("utf-8", "surrogatepass")) for c in word)
            return [counts[k - 1] for k in ends]
        if len(word) == 3 and word[0] == "'" and word[1:].isalpha():  # 're is one word, but 'r are two
            counts[1] = self.total(word[:2])
        return counts[:-1]

    def total(self, text: str) -> int:
        """Number of tokens of ``text``."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self.word(w)[-1] for part in parts for w in SPLIT.findall(part))

    def _plain(self, text: str) -> np.ndarray:
        """Tokens of each prefix of a ``text`` without special tokens, from the empty one on."""
        words = [self.word(w) for w in SPLIT.findall(text)]
        sizes = [len(w) for w in words]
        before = np.cumsum([0, *(w[-1] for w in words)])[:-1]
        found = np.zeros(len(text) + 1, np.int32)
        found[1:] = np.fromiter(chain.from_iterable(words), np.int32, len(text)) + np.repeat(before, sizes)
        # At the end of a prefix, white space is one word; inside a text its last character is another.
        for run in SPACES.finditer(text):
            found[run.start() + 1 : run.end() + 1] = found[run.start()] + np.array(self.word(run.group()))
        return found

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, 2, ... characters of ``text``."""
        found, at = np.zeros(len(text) + 1, np.int32), 0
        for special in self.special.finditer(text):
            # Until its last character has come, a special token is ordinary text.
            found[at : special.end()] = found[at] + self._plain(text[at : special.end() - 1])
            at = special.end()
            found[at] = found[special.start()] + 1
        found[at:] = found[at] + self._plain(text[at:])
        return found


def count_tokens(docs: DataFrame, tokenizer: str | None = None, with_prefixes: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, prefix_tokens) of each row of ``docs`` (doc_id, text).

    ``prefix_tokens`` holds the number of tokens of the first 0, 1, 2, ... characters of the
    text, for :func:`tokens_of_first` and :func:`longest_within`; it is null unless
    ``with_prefixes``.  Null texts count as empty ones: no bytes, no tokens.  Repeated rows
    are counted each; other columns are ignored.  ``tokenizer`` is a byte-level BPE file of
    the ``tokenizers`` library, by default the 50k one in ``$TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PrefixCounter(path)
        for batch in batches:
            for first in range(0, len(batch), 500):  # prefix counts take more room than texts
                rows = batch.iloc[first : first + 500]
                texts = [t or "" for t in rows["text"]]
                out = pd.DataFrame({"doc_id": rows["doc_id"], "n_bytes": [len(t.encode("utf-8", "surrogatepass")) for t in texts]})
                found = [counter.prefixes(t) for t in texts] if with_prefixes else [None] * len(texts)
                totals = [int(p[-1]) for p in found] if with_prefixes else map(counter.total, texts)
                yield out.assign(n_tokens=list(totals), prefix_tokens=found)

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id long, n_bytes long, n_tokens long, prefix_tokens array<int>")


def tokens_of_first(chars: Column, prefix_tokens: str = "prefix_tokens") -> Column:
    """Number of tokens of the first ``chars`` characters, of the whole text if it is shorter."""
    return F.get(prefix_tokens, F.least(chars, F.size(prefix_tokens) - 1))


def longest_within(budget: Column, prefix_tokens: str = "prefix_tokens") -> Column:
    """Number of characters of the longest beginning of the text that takes at most ``budget`` tokens."""
    return F.array_max(F.transform(prefix_tokens, lambda n, chars: F.when(n <= budget, chars)))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1024."""
    counted = count_tokens(load(spark, folder, "documents")).drop("prefix_tokens")
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


ship_by_value(sys.modules[__name__])
