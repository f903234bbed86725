"""Unigram scores against plain counting; the model against them on texts it has not seen."""

import math
import re
from collections import Counter

import numpy as np

from tillroll.llm import recurrent_lm


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)})), None]


def check_base(rows, docs, training):
    c = Counter(t for _, text in training for t in tokens(text))
    n, v = sum(c.values()), len(c)
    want = sorted(((i, len(tokens(t)), sum(c[x] > 0 for x in tokens(t)), n, sum(math.log10((c[x] + 1) / (n + v + 1)) for x in tokens(t))) for i, t in docs), key=str)
    got = sorted(((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in rows), key=str)
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert np.allclose([g[4] for g in got], [w[4] for w in want], rtol=1e-9)


def test_scores(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(900):
        topic = i % 3  # Words of one topic go together, which single-word counts cannot know.
        rows.append((i, " ".join(f"T{topic}w{int(w)}" for w in rng.zipf(1.4, rng.integers(20, 200)) % 400)))
    odd = [(1000, None), (1001, ""), (1001, " \n"), (None, "T1w1 unseen"), (1002, "T1w1 " * 5000)]
    docs = spark.createDataFrame(rows[700:] + odd, "doc_id long, text string").repartition(2)
    training = spark.createDataFrame(rows[:700], "doc_id long, text string").repartition(2)
    got = recurrent_lm.score_documents(docs, training).collect()
    check_base(got, rows[700:] + odd, rows[:700])
    seen = [r for r in got if r["doc_id"] is not None and r["doc_id"] < 1000]
    assert all(r["score"] < 0 for r in got)
    assert sum(r["score"] for r in seen) > sum(r["base_score"] for r in seen)


def test_partitions_and_shards_of_the_training_texts(spark, monkeypatch):
    """The same scores however the texts are dealt out; averaged over many shards nearly the same."""
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(f"t{i % 3}w{int(w)}" for w in rng.zipf(1.4, 120) % 200)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def total(partitions):
        got = recurrent_lm.score_documents(docs.where("doc_id >= 900"), docs.where("doc_id < 900").repartition(partitions)).collect()
        return sum(r["score"] for r in got), sum(r["base_score"] for r in got)

    few, base = total(2)
    assert np.isclose(total(60)[0], few, rtol=1e-6) and few > base
    monkeypatch.setattr(recurrent_lm, "SHARD_WORDS", 20_000)
    monkeypatch.setattr(recurrent_lm, "AVERAGED_AT_ONCE", 2)
    assert total(2)[0] > base


def test_counts_beyond_the_table_are_joined(spark):
    rows = [(i, f"a b c{i % 5} d{i}") for i in range(40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    real = recurrent_lm.Counts.of
    recurrent_lm.Counts.of = classmethod(lambda cls, counted: real(counted, 6))
    try:
        small = recurrent_lm.CLASSES, recurrent_lm.CLASS_WORDS
        recurrent_lm.CLASSES, recurrent_lm.CLASS_WORDS = 2, 2
        check_base(recurrent_lm.score_documents(frame, frame).collect(), rows, rows)
    finally:
        recurrent_lm.Counts.of = real
        recurrent_lm.CLASSES, recurrent_lm.CLASS_WORDS = small


def test_probabilities_add_up_to_one():
    words = np.arange(1, 5001, dtype=np.uint64)
    counts = recurrent_lm.Counts(words, np.full(5000, 3), np.arange(5000, dtype=np.int32), 15000, 5000)
    model = recurrent_lm.Model(counts)
    state = np.full((1, model.hidden), 0.3, np.float32)
    every = np.arange(model.size + 1)
    logs, _ = model.output(np.repeat(state, len(every), axis=0), every)
    assert abs(np.exp(logs.astype(float)).sum() - 1) < 1e-3


def test_every_window_changes_the_weights():
    counts = recurrent_lm.Counts(np.arange(1, 2401, dtype=np.uint64), np.full(2400, 10), np.arange(2400, dtype=np.int32), 24000, 2400)
    model = recurrent_lm.Model(counts)
    before = model.weights["input"].copy()
    # Each word stands at one step only.
    words = (np.arange(48) * 50 + np.arange(500)[:, None] % 50).ravel()
    model.read(words, np.arange(501) * 48, recurrent_lm.Adam())
    changed = (model.weights["input"] != before).any(axis=1)
    assert changed[:47 * 50].all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert recurrent_lm.score_documents(none, none).collect() == []
    row = recurrent_lm.score_documents(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), none).first()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0.0)
