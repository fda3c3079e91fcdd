"""Models of text quality, language and probability on rows made up for the tests."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.llm import fingerprints, language_models, languages, toxicity


def test_language_model_probabilities(spark):
    rows = [(1, "a b a b a b c"), (2, "A b\ta"), (3, None), (4, ""), (5, "a b zz"), (6, "c a"), (7, "b " * 5_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    found = {r.doc_id: r for r in language_models.score_texts(docs, F.col("doc_id").isin(1, 2, 3, 4, 7)).collect()}
    texts = {k: [*(t or "").lower().split(), None] for k, t in rows}
    counts = Counter(w for k in (1, 2, 3, 4, 7) for w in texts[k])
    mass = counts.total() + len(counts) + 1
    for k, words in texts.items():
        row = found[k]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), counts.total())
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / mass) for w in words))
    assert len(found) == len(rows)


def test_language_model_finds_pairs_in_little_memory():
    draw, pack = np.random.default_rng(3), language_models.squeeze
    places = np.append(np.arange(1000), draw.integers(0, 1000, 499_000))
    block = pd.Series({"words": pack(np.arange(1000)), "places": pack(places), "sizes": pack(np.full(1000, 500))})
    answers = pd.DataFrame({"step": [0], "part": [0], "first": [pack(np.arange(1000) + 2)], "second": [pack(np.full(1000, 500))]})
    tracemalloc.start()
    pairs = language_models.Pairs(block, answers, 1, 500_000, 1000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    before = np.where(np.arange(500_000) % 500, np.roll(places, 1), 1000)
    assert (pairs.before[pairs.at] == before).all() and (pairs.word[pairs.at] == places).all()
    assert peak < 60 * 500_000


def katz(texts):
    """P(word | history) of the same model, computed directly on all pairs."""
    words, pairs = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip(["start", *t], t))
    factors = language_models.discounts(np.bincount(list(pairs.values()), minlength=8))
    mass, after = words.total() + len(words) + 1, Counter(h for h, _ in pairs.elements())

    def base(word):
        return (words[word] + 1) / mass

    def share(n, history):
        return (factors[n] if n <= 5 else 1) * n / (after[history] + 1)

    def chance(history, word):
        if n := pairs[history, word]:
            return share(n, history)
        seen = [w for h, w in pairs if h == history]
        return base(word) * (1 - sum(share(pairs[history, w], history) for w in seen)) / (1 - sum(map(base, seen)))

    return chance


def test_backoff_probabilities_are_exact_and_add_up_to_one(spark):
    train = ["a", "a", "a a", "b", "b a", "c", "", "a b", "b", *["d e"] * 9]
    held = ["a a", "a b", "a c", "a unknown b", "d e", "", "e e e"]
    docs = spark.createDataFrame(list(enumerate(train + held)), "doc_id long, text string").repartition(4)
    chance = katz([[*t.split(), "end"] for t in train])
    for history in ("start", "a", "b", "c", "d", "unknown"):
        assert sum(chance(history, w) for w in ("a", "b", "c", "d", "e", "end", "unknown")) == pytest.approx(1)
    for row in language_models.score_texts(docs, F.col("doc_id") < len(train)).collect():
        words = [*(train + held)[row.doc_id].split(), "end"]
        assert row.score == pytest.approx(sum(math.log10(chance(h, w)) for h, w in zip(["start", *words], words)))


def test_scores_depend_on_training_texts_alone(spark, monkeypatch):
    monkeypatch.setattr(language_models, "SHARE", 20)
    draw = random.Random(3)
    texts = [" ".join(draw.choices("abcdefghijklmnop", [0.8**k for k in range(16)], k=30)) for _ in range(40)] + ["p o n " * 300] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    score = lambda rows: {r.doc_id: r.score for r in language_models.score_texts(rows, F.col("doc_id") < 36).collect()}
    whole = score(docs)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, 2)
        assert score(docs) == pytest.approx(whole)
    finally:
        spark.conf.set(size, before)
    assert score(docs.where("doc_id < 40")) == pytest.approx({k: v for k, v in whole.items() if k < 40})


def test_rare_words_are_histories_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(language_models, "SHARE", 8)
    monkeypatch.setattr(language_models, "TOKENS_PER_PART", 300)
    draw = random.Random(4)
    texts = [" ".join(draw.choices([f"w{k}" for k in range(40)], [1 / (k + 1) for k in range(40)], k=30)) for _ in range(60)] + ["w3 new w7 w39", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    chance = katz([[*t.split(), "end"] for t in texts[:45]])
    for row in language_models.score_texts(docs, F.col("doc_id") < 45).collect():
        words = [*texts[row.doc_id].split(), "end"]
        assert row.score == pytest.approx(sum(math.log10(chance(h, w)) for h, w in zip(["start", *words], words)))


def test_language_codes(spark):
    assert all((a != b).sum() >= 4 for i, a in enumerate(languages.codewords(4)) for b in languages.codewords(4)[:i])
    many = languages.codewords(40)
    assert min((a != b).sum() for i, a in enumerate(many) for b in many[:i]) >= 15
    letters = {"aa": "abcde", "bb": "fghij", "cc": "жзикл", "dd": "αβγδε"}
    draw = random.Random(1)
    text = lambda lang: " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(12))
    rows = [(k, text(lang), lang) for k, lang in enumerate(list(letters) * 20)]
    train = spark.createDataFrame([*rows, (90, None, "aa"), (91, "abc", None)], "doc_id long, text string, lang string")
    model = languages.fit(train)
    odd = [(900, None), (901, ""), (902, "12 ½ -- 5²"), (903, text("aa") + " " + text("aa").upper())]
    new = spark.createDataFrame([(k, text(lang)) for k, lang in enumerate(letters)] + odd, "doc_id long, text string")
    found = {r.doc_id: r for r in languages.identify(new, model).collect()}
    assert [found[k].lang_pred for k in range(4)] == list(letters)
    assert [found[k].lang_pred for k in range(900, 904)] == ["und"] * 3 + ["aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = languages.fit(train.limit(0))
    assert {r.lang_pred for r in languages.identify(new, nothing).collect()} == {"und"}


def test_languages_of_held_out_documents(spark, data_dir):
    found = languages.document_languages(spark, data_dir).where("held_out")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    assert found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_folding_and_exceptions():
    lexicon = toxicity.Lexicon({"fool": 5.0}, {"fool moon"}, (0.0, 1.0, 0.0)).automaton()
    weight = lambda text: toxicity.matched(text, lexicon)[0]
    assert weight("FOOL!") == weight("f00ls") == weight("fооl") == 5  # the last with two Cyrillic letters
    assert weight("tomfool") == weight("a fool moon") == weight(None) == weight("") == 0
    assert weight("fool fool moon fool") == 10


def test_toxicity_of_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    found = toxicity.document_toxicity(spark, data_dir).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    right = sum(r.toxic == r.predicted == 1 for r in found)
    assert right >= 0.9 * sum(r.predicted for r in found) and right >= 0.5 * sum(r.toxic for r in found)


def test_toxicity_without_labels(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, None, 1)], "doc_id long, text string, toxic int")
    lexicon = toxicity.fit(rows)
    assert lexicon.terms == {} and toxicity.score(rows, lexicon).count() == 2


def test_fingerprint_likeness_is_weighted_jaccard_similarity(spark):
    draw = random.Random(2)
    sets = [{draw.randrange(300): draw.choice([1.0, 2.0, 5.0]) for _ in range(150)} for _ in range(20)]
    rows = [(k, t, w) for k, s in enumerate(sets) for t, w in s.items()]
    terms = spark.createDataFrame(rows, "doc_id int, term int, weight double").withColumn("term", F.xxhash64("term"))
    codes = fingerprints.weighted_samples(terms, ["doc_id"]).groupBy("doc_id").agg(F.collect_list("code").alias("c"))
    pairs = codes.alias("x").join(codes.toDF("other", "d"), F.expr("doc_id < other")).select("doc_id", "other", fingerprints.likeness("c", "d").alias("near"))
    errors = []
    for r in pairs.collect():
        a, b = sets[r.doc_id], sets[r.other]
        either = a.keys() | b.keys()
        errors.append(r.near - sum(min(a.get(t, 0), b.get(t, 0)) for t in either) / sum(max(a.get(t, 0), b.get(t, 0)) for t in either))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.1


def test_fingerprints_follow_counted_terms(spark):
    draw = random.Random(6)
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(draw.choices(words, k=300)) for _ in range(12)]
    line = " the same line again" * 90
    pairs = [(t, t[: len(t) * k // 12] + " " + texts[k - 1][len(t) * k // 12 :]) for k, t in enumerate(texts)]
    pairs += [(texts[0] + line, texts[0] + line[:20]), (texts[1] + line, texts[2] + line), (texts[0], texts[0]), ("", None), ("a", "")]
    df = spark.createDataFrame([(k, *p) for k, p in enumerate(pairs)], "doc_id long, one string, other string")
    near = {r.doc_id: r.near for r in df.select("doc_id").join(fingerprints.fingerprint(df, ["one", "other"]), "doc_id", "left").select(
        "doc_id", fingerprints.likeness("one", "other").alias("near")).collect()}
    errors = []
    for k, (one, other) in enumerate(pairs[:15]):
        a, b = (Counter(zip(t.split(), [*t.split()[1:], None])) for t in (one, other))
        weight = lambda counts: sum(n * len(w) for (w, _), n in counts.items())
        errors.append(near[k] - weight(a & b) / weight(a | b))
    assert max(map(abs, errors)) < 0.25 and abs(np.mean(errors)) < 0.05
    assert near[14] == 1 and near[16] == 0
