"""Searches for copies, repeats and benchmark items against brute force on rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import benchmarks, near_duplicates, repeats
from tessera.llm.words import window_hashes


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, blank, null, short and long texts."""
    draw = random.Random(5)
    word = lambda: draw.choice("abcdefghij") + str(draw.randrange(400))
    base = [" ".join(word() for _ in range(draw.randrange(60, 200))) for _ in range(25)]
    rows = base + base[:4] + [None, "", " \n\t ", "one", "One", "two words", "x" * 50_000, "la " * 3_000]
    for text in base[:12]:
        for _ in range(6):
            words = text.split()
            for _ in range(draw.randrange(1, 5)):
                words[draw.randrange(len(words))] = word()
            rows.append(" ".join(words))
    passage = " ".join(word() for _ in range(80))
    rows += [f"{text[:90]}\n{passage}  {text[90:180]}" for text in base[12:20]]
    draw.shuffle(rows)
    return dict(enumerate(rows, 3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "extra", 1) for k, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, hash string, component long").repartition(7)


def groups(texts, width):
    sets, root = {}, {}
    for k, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[k] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
        root[k] = k
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {k: (len(sets[k]), root[k], root[k] == k) for k in sets}


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicate_groups(docs, texts, width):
    found = near_duplicates.near_duplicates(docs, width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == groups(texts, width)
    assert len(found) == len(texts)


def test_thousands_of_copies_that_resemble_only_their_original(spark):
    draw = random.Random(11)
    original = [f"w{k}" for k in range(200)]
    rows = [(0, " ".join(original))]
    for k in range(1, 3001):
        words = list(original)
        for at in draw.sample(range(5, 195), 3):
            words[at] = f"own{k}at{at}"
        rows.append((k, " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()
    assert len(found) == 3001 and {r.component_id for r in found} == {0}


def test_repeated_passages(docs, texts):
    first, want = {}, {}
    for k, text in sorted(texts.items()):
        words = (text or "").split()
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = set()
        for i, window in enumerate(windows):
            if first.setdefault(window, k) != k:
                gone.update(range(i, i + 50))
        if gone:
            want[k] = (len(gone), [w for i, w in enumerate(words) if i not in gone])
    found = repeats.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_removed, r.kept.split()) for r in found} == want and want


@pytest.mark.parametrize("window", [10, 40, 90])
def test_other_window_lengths(spark, window):
    shared = " ".join(f"w{k}" for k in range(window))
    rows = [(1, f"a {shared} b"), (2, f"c\n{shared}  d"), (3, shared[3:])]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window).collect()
    assert [(r.doc_id, r.n_removed, r.kept) for r in found] == [(2, window, "c\nd")]


def test_window_hashes_depend_on_the_words_alone():
    words = np.arange(300, dtype=np.uint64)
    for width in (1, 2, 5, 25, 50):
        hashes = window_hashes(words, width)
        assert len(set(hashes.tolist())) == 301 - width
        assert (window_hashes(words[40:], width) == hashes[40:]).all()
    assert not len(window_hashes(words, 301)) and not len(window_hashes(words, 0))


def test_benchmark_items_are_found_reordered_and_in_long_texts(spark):
    item = [f"q{k}" for k in range(30)]
    moved = " ".join(item[15:] + ["and", "so"] + item[:15])
    rows = [
        (1, " ".join(item).upper()), (2, "filler " * 20_000 + moved), (3, " ".join(item[:12])), (4, None), (5, ""),
        (6, " ".join(item[::-1])), (7, " ".join(item)), (7, " ".join(item)),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    items = spark.createDataFrame([(9, " ".join(item)), (8, "too short"), (7, None)], "item_id long, text string")
    found = benchmarks.contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.tiles) for r in found) == [(1, 9, 1), (2, 9, 2), (7, 9, 1), (7, 9, 1)]
    # Blocks of one byte take a pass for nearly every item.
    assert benchmarks.contaminated(docs, items, block_bytes=100).count() == 4
    assert benchmarks.contaminated(docs, items.limit(0)).count() == 0


def test_tables_without_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeats.without_repeats(none).count() == 0


def test_all_documents_of_the_odd_tables(spark, odd_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    found = repeats.document_repeats(spark, odd_dir).collect()
    assert len(found) == len(docs)
    for row in found:
        words = (docs[row.doc_id] or "").encode().split()
        assert row.n_words == len(words)
        if not row.n_removed:
            assert row.kept_sha256 == hashlib.sha256(b" ".join(words)).hexdigest()
