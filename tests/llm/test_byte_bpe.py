"""Encoding in chunks against the tokenizer on whole texts, and exact decoding."""

import os
import random

import numpy as np
import pytest

from tillroll.llm import byte_bpe


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_equals_whole_text_encoding(spark, vocabulary):
    rng = random.Random(5)
    parts = ["it's", " we'LL", "  ", "\n\n", "\t", " ", "漢字かな", "é", "naïve", "123", "!?", " ", " ", "🙂", "<|endoftext|>", "a" * 90, "'", "\r\n"]
    texts = [None, "", " ", "short text"] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 400))) for _ in range(150)] + ["z" * 5000, " " * 3000, "x y" * 2000]
    rows = [(i % 140, t, b"clash") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids binary")
    encoded = byte_bpe.encode(frame, vocabulary, chunk_chars=50, overlap_chars=5)
    got = byte_bpe.decode(encoded, vocabulary).collect()
    whole = byte_bpe.encoder(vocabulary)
    want = [(i, np.array(whole.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t, _ in rows]
    assert sorted((r["doc_id"], bytes(r["ids"]), bytes(r["decoded"])) for r in got) == sorted(want)


def test_empty_table(spark, vocabulary):
    assert byte_bpe.encode(spark.createDataFrame([], "doc_id long, text string"), vocabulary).collect() == []
