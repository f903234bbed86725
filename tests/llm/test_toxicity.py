"""Neighbour search against all cosines, and held-out accuracy on made-up texts."""

import numpy as np
import pyarrow as pa

from tillroll.llm import toxicity


def test_block_bounds_lose_no_neighbour():
    rng = np.random.default_rng(0)
    vectors = (rng.random((1000, 30)) * (rng.random((1000, 30)) < 0.1)).astype(np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    word, example = np.nonzero(vectors.T)
    index = toxicity.Index(np.arange(30, dtype=np.uint64), np.ones(30), np.searchsorted(word, np.arange(31)), example, vectors[example, word],
                           rng.random(1000) < 0.5, np.arange(1000), 0.1)
    for _ in range(50):
        words = np.sort(rng.choice(30, 4, replace=False))
        values = index.vector(words, rng.integers(1, 5, 4))
        at, scores = index.nearest(words, values)
        assert np.allclose(scores, np.sort(vectors[:, words] @ values)[::-1][:len(scores)], atol=1e-6)
        assert len(at) == toxicity.NEIGHBOURS


def test_blocks_of_other_kinds_of_texts_are_skipped(spark):
    """Made-up languages: half the common words of each text are its language's own."""
    rng = np.random.default_rng(6)
    rows = [(i, " ".join([f"l{i % 5}w{int(w)}" for w in rng.integers(0, 12, 30)] + [f"r{int(w)}" for w in rng.integers(0, 500, 10)])) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = toxicity.fit(docs, docs.selectExpr("doc_id", "int(doc_id % 9 = 0) AS toxic"))
    batch = pa.RecordBatch.from_pydict({"_text": [text for _, text in rows[:200]]})
    _, end, text, words, times = next(toxicity._counted_words(batch, index.words))
    words, dense = words.astype(np.int64), np.zeros((len(index.ids), len(index.words)), np.float32)
    dense[index.examples, np.repeat(np.arange(len(index.words)), np.diff(index.first))] = index.values
    bounds, values = np.searchsorted(text, np.arange(end + 1)), index.vector(words, times, text)
    for i, (at, similarity) in enumerate(index.nearest_of_each(bounds, words, values)):
        own = slice(bounds[i], bounds[i + 1])
        every = np.sort(dense[:, words[own]] @ values[own])[::-1]
        assert np.allclose(similarity, every[:toxicity.NEIGHBOURS], atol=1e-5)
    assert index.visited < 0.5 * index.possible


def test_votes_become_chances():
    rng = np.random.default_rng(7)
    votes = rng.random(4000)
    toxic = rng.random(4000) < votes ** 3 / (votes ** 3 + (1 - votes) ** 3)
    (start, slope), _ = toxicity.fit_odds(votes, toxic)
    assert abs(start) < 0.2 and abs(slope - 3) < 0.3
    assert np.allclose(toxicity.fit_odds(votes[:1], toxic[:1])[0], (0, 1), atol=0.3)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    rows, labels = [], []
    for i in range(800):
        words = [f"w{int(w)}" for w in rng.zipf(1.5, 60) % 300]
        if i % 6 == 0:  # Made-up insults.
            words[rng.integers(60)] = ["Grumble,", "SNORT", "blargh!"][i % 3]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 6 == 0)))
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), (None, "grumble"), (5, "snort " * 20_000)], "doc_id long, text string")
    index = toxicity.fit(docs, spark.createDataFrame(labels[:500] + [(None, 1), (3, None)], "doc_id long, toxic int"))
    got = toxicity.rate(docs, index).collect()
    assert len(got) == len(rows) + 4 and all(0 <= r["score"] <= 1 for r in got)
    unseen = [r for r in got if r["doc_id"] is not None and 500 <= r["doc_id"] < 800]
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 6 == 0) for r in unseen)
    assert all(r["evidence"][0]["toxic"] for r in unseen if r["doc_id"] % 6 == 0)


def test_copy_of_an_example_without_telling_words(spark):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(f"w{int(w)}" for w in rng.integers(0, 3000, 40))) for i in range(300)]
    docs = spark.createDataFrame(rows + [(1000, rows[7][1])], "doc_id long, text string")
    index = toxicity.fit(docs, spark.createDataFrame([(i, int(i % 10 == 7)) for i in range(300)], "doc_id long, toxic int"))
    assert sorted(index.ids) == list(range(300))
    copy = toxicity.rate(docs.where("doc_id = 1000"), index).first()
    assert copy["score"] >= 0.3
    assert copy["evidence"][0]["id"] == 7 and abs(copy["evidence"][0]["similarity"] - 1) < 1e-5


def test_all_labelled_rows_of_the_sample_are_in_the_index(spark):
    docs = spark.range(4200).selectExpr("id AS doc_id", "concat('w', id % 90, ' w', id % 70) AS text")
    index = toxicity.fit(docs, docs.selectExpr("doc_id", "int(doc_id >= 4150) AS toxic"))
    assert np.array_equal(np.sort(index.ids), np.arange(4200)) and index.labels.sum() == 50


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    index = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [tuple(r) for r in toxicity.rate(docs, index).collect()] == [(1, 0.0, [])]
    assert toxicity.rate(docs.limit(0), index).collect() == []
