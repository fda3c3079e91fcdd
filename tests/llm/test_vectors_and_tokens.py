"""Token counts of prefixes, whitened vectors and hard negatives against direct computations."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives, token_counts, whitening

INF, NAN = float("inf"), float("nan")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_prefix_counts_equal_encoding_each_prefix(tokenizer):
    counter = token_counts.PrefixCounter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    parts = ["a", "'", "re", "'ll", "s", " ", "  ", "\n", "\t", "1", "22", "é", "　", "🙂", "<|endoftext|>", "<|endof", "!", "...", "the", " hello", "\r\n", "ß"]
    draw = random.Random(3)
    for _ in range(400):
        text = "".join(draw.choices(parts, k=draw.randrange(15)))
        direct = [len(tokenizer.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert (counter.prefixes(text).tolist(), counter.total(text)) == (direct, direct[-1]), repr(text)


def test_token_counts_answer_budget_questions(spark, tokenizer):
    texts = [None, "", "don't  stop\n\n now", "unbelievable " * 3_000, "same", "same"]
    docs = spark.createDataFrame([(k, t, -1) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens long")
    found = token_counts.count_tokens(docs, with_prefixes=True).select(
        "*",
        token_counts.tokens_of_first(F.lit(7)).alias("of_first"),
        token_counts.longest_within(F.lit(3)).alias("longest"),
    )
    rows = {r.doc_id: r for r in found.collect()}

    def size(text):
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    for k, text in enumerate(t or "" for t in texts):
        assert (rows[k].n_bytes, rows[k].n_tokens, rows[k].of_first) == (len(text.encode()), size(text), size(text[:7]))
        assert rows[k].longest == max(n for n in range(min(len(text), 99) + 1) if size(text[:n]) <= 3)
    plain = {r.doc_id: (r.n_tokens, r.prefix_tokens) for r in token_counts.count_tokens(docs).collect()}
    assert plain == {k: (r.n_tokens, None) for k, r in rows.items()}
    assert token_counts.count_tokens(docs.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [[5, 4, 3, 2, 1, 1, 0, 0], [1] * 8, [9, 9, 9, 1e-3, 1e-3, 1e-3, 0, 0], [0] * 8, [1], [2, 1]])
def test_leading_components_solve_the_eigenproblem(spread):
    q = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spread),) * 2))[0]
    v = q @ np.diag(np.array(spread, float)) @ q.T
    values, axes = whitening.leading_components((v + v.T) / 2, 6)
    assert np.allclose(values, [s for s in spread if s][:6], rtol=1e-9)
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)
    assert np.allclose(v @ axes, axes * values, atol=1e-12)


def test_whitened_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = [(draw.standard_normal(5) * [3, 2, 1, 1, 0]).round(3).tolist() for _ in range(40)]
    rows = [*enumerate(vectors), (50, vectors[0]), (51, None), (52, [1.0, None, 1.0, 1.0, 1.0]), (53, [NAN] * 5), (54, [INF] * 5), (55, []), (56, [1.0])]
    df = spark.createDataFrame([(k, v, 1) for k, v in rows], "vec_id long, embedding array<float>, n int").repartition(4)
    found = {(r.vec_id, r.component): r for r in whitening.whiten(df, 3).collect()}
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert {k for k, _ in found} == {*range(40), 50} and len(found) == 41 * 3
    for k, own in [*enumerate(x), (50, x[0])]:
        for c in (1, 2, 3):
            row = found[k, c]
            assert (row.n, row.deviation) == (len(fit), int(((len(fit) * own - fit.sum(0)) ** 2).sum()))
            assert abs(row.whitened) == pytest.approx(abs((own - fit.mean(0)) @ axes[:, -c]) / values[-c] ** 0.5, abs=1e-8)
            assert row.explained == pytest.approx(values[-c] / values.sum()) and row.identity_error < 1e-9
    for none in (df.limit(0), df.where("vec_id in (0, 50)"), df.where("vec_id = 51")):
        assert whitening.whiten(none).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    df = spark.createDataFrame([(1, [1e30, 0.0]), (2, [-1e30, 1.0]), (3, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert {r.deviation for r in whitening.whiten(df).where("vec_id < 3").collect()} == {None}


@pytest.mark.parametrize("reach", [1, 9, 300, 1 << 20, 1 << 28])
def test_packed_products_are_exact(reach):
    draw = np.random.default_rng(reach)
    anchors, rows = draw.integers(-reach, reach + 1, (7, 33)), draw.integers(-reach, reach + 1, (101, 33))
    assert (hard_negatives.inner_products(anchors, rows) == (anchors.astype(object) @ rows.T.astype(object))).all()


def direct_negatives(rows, anchors):
    rows = {k: (label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for k, v, label in rows}
    for a in anchors:
        scored = sorted((-int(rows[a][1] @ x), k) for k, (_, x) in rows.items())
        same = [(-s, k) for s, k in scored if k != a and rows[k][0] == rows[a][0]][:5]
        for p_score, p in same:
            other = [(-s, k) for s, k in scored if rows[k][0] != rows[a][0] and 50 * p_score <= -100 * s <= 95 * p_score][:3]
            yield from ((a, p, rank, k, p_score, s) for rank, (s, k) in enumerate(other, 1))


def test_hard_negatives_match_a_full_search(spark, monkeypatch):
    draw = np.random.default_rng(4)
    rows = [(k, (draw.integers(-3, 4, 6) / 4).tolist(), int(draw.integers(3))) for k in range(300)]
    odd = [(901, None, 1), (902, [1.0] * 5 + [None], 1), (903, [INF] * 6, 1), (904, [NAN] * 6, 0), (905, [1.0] * 6, None), (906, [1.0], 1)]
    df = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, embedding array<float>, label int, score string").repartition(5)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 5)
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == set(direct_negatives(rows, range(0, 300, 20)))
    assert hard_negatives.hard_negatives(df, F.lit(False)).count() == 0
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0
