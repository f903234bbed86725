"""Removed passages against a scan of every 100-byte string."""

import random

import numpy as np
import pytest

from tillroll.llm import repeated_spans


def by_scan(docs, span=100):
    first, out = {}, []
    for doc_id, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - span + 1):
            s = data[i:i + span]
            first[s] = min(first.get(s, (doc_id, i)), (doc_id, i))
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - span + 1):
            if first[data[i:i + span]] < (doc_id, i):
                gone[i:i + span] = b"\1" * span
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((doc_id, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out)


def made_up_docs(seed):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("abcdeé 漢") for _ in range(n))
    shared = [text(n) for n in (80, 100, 130, 400, 3000)]
    docs = [(i, "".join(rng.choice([text(rng.randint(0, 90)), rng.choice(shared), rng.choice(shared)[3:120]]) for _ in range(rng.randint(0, 8)))) for i in range(40, 0, -1)]
    return docs + [(50, None), (51, ""), (52, "ab" * 700), (53, "x" * 99), (54, "x" * 100), (55, "x" * 101), (7, docs[0][1]), (7, docs[0][1]), (60, docs[3][1] * 3)]


@pytest.mark.parametrize("large_bucket", [1, 3, 16384])
def test_equals_scan(spark, monkeypatch, large_bucket):
    monkeypatch.setattr(repeated_spans, "REFINE_BYTES", 5000)
    monkeypatch.setattr(repeated_spans, "ROWS_AT_ONCE", 100)
    monkeypatch.setattr(repeated_spans, "LARGE_BUCKET", large_bucket)
    for seed in (1, 2):
        docs = made_up_docs(seed)
        frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, n_removed int").repartition(5)
        got = repeated_spans.remove_repeats(frame).collect()
        assert sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got) == by_scan(docs)
        cut = repeated_spans.drop_repeats(frame)
        assert cut.columns == frame.columns and cut.count() == len(docs)
        assert sorted((r["doc_id"], r["text"] or "") for r in cut.collect()) == sorted((r[0], r[4].decode("utf-8", "ignore")) for r in by_scan(docs))


def test_empty_table(spark):
    assert repeated_spans.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_buckets_hold_equal_strings():
    rng = np.random.default_rng(5)
    words = [bytes(rng.integers(97, 99, n, np.uint8)) for n in (3, 8, 20, 40)]
    runs = [b"".join(words[i] for i in rng.integers(0, 4, 12)) for _ in range(60)] + [b"a" * 90, b"short"]
    room = np.concatenate([np.arange(len(r), 0, -1) for r in runs])
    text, span = b"".join(runs), 32
    pointer = repeated_spans._string_buckets(np.frombuffer(text, np.uint8), room, span)
    starts = np.flatnonzero(room >= span).tolist()
    pairs = {(int(pointer[i]), text[i:i + span]) for i in starts}
    assert len(pairs) == len({p for p, _ in pairs}) == len({s for _, s in pairs}) < len(starts)
