"""Links between two tokenizers' tokens against byte-by-byte comparison."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillroll.llm import token_alignment
from tillroll.llm.incidence import Incidence

TEXTS = [None, "", "a", "Hello  there,\tworld", "the cat the cat", "été 東京 😀 نص", "x▁y", "<s> <0x41> <|endoftext|>", " \n\n  ", "the cat the cat", "\x00\x1c!\x1c ok",
         "zqxj" * 50, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa"]


@pytest.fixture(scope="module")
def tokenizers():
    return token_alignment.default_tokenizers()


@pytest.fixture(scope="module")
def by_hand(tokenizers):
    """Per text: (tokens of a, tokens of b, links, groups), from the bytes of single tokens."""
    a_model = Tokenizer.from_buffer(tokenizers.byte_level)
    a_model.encode_special_tokens = True
    encoders = tokenizers.encoders()
    shown = token_alignment._byte_characters()

    def describe(text):
        text = text or ""
        a = a_model.encode(" " + text, add_special_tokens=False).ids
        b = encoders.b.encode(text)
        a_bytes = [bytes(shown[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [encoders.b_bytes[i] for i in b]
        if not text or not (b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode()):
            return [], [], [], ""
        a_of = [i for i, token in enumerate(a_bytes) for _ in token]
        b_of = [j for j, token in enumerate(b_bytes) for _ in token]
        groups, one = [], ([], [])
        for at in range(len(a_of)):
            a_ends = at + 1 == len(a_of) or a_of[at + 1] != a_of[at]
            b_ends = at + 1 == len(b_of) or b_of[at + 1] != b_of[at]
            if a_ends:
                one[0].append(a[a_of[at]])
            if b_ends:
                one[1].append(b[b_of[at]])
            if a_ends and b_ends:
                groups.append(one)
                one = ([], [])
        return a, b, sorted(set(zip(a_of, b_of))), groups
    return [describe(text) for text in TEXTS]


def test_figures_equal_a_plain_count(spark, tokenizers, by_hand):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, slice string")
    got = {r["doc_id"]: r for r in token_alignment.describe_alignment(docs.repartition(3), tokenizers).collect()}
    count = Counter(pair for a, b, links, _ in by_hand for pair in {(a[i], b[j]) for i, j in links})
    best = {}
    for (a, _), n in count.items():
        best[a] = max(n, best.get(a, 0))
    assert len(got) == len(TEXTS)
    for i, (a, b, links, groups) in enumerate(by_hand):
        counts = [(count[a[x], b[y]], best[a[x]]) for x, y in links]
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        want = (i, len(a), len(b), len(groups), len(links), sum(len(x) * len(y) for x, y in groups), sum(n == most for n, most in counts), sum(n for n, _ in counts),
                hashlib.sha256(written.encode()).hexdigest() if a else "")
        assert tuple(got[i]) == want, TEXTS[i]
    assert got[3]["n_a"] and got[5]["n_a"] and not got[6]["n_a"]


def test_texts_are_aligned_in_small_blocks(spark, tokenizers, monkeypatch):
    texts = pa.RecordBatch.from_pydict({"_id": range(40), "_text": ["Some words, again. " * 1_000] * 40})
    assert max(aligned.a_bytes.width for _, aligned in token_alignment._alignments([texts], tokenizers)) < 300_000
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)
    whole = sorted(token_alignment.describe_alignment(docs, tokenizers).collect())
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 20)
    assert sorted(token_alignment.describe_alignment(docs, tokenizers).collect()) == whole


def test_links_of_both_kinds(spark, tokenizers, by_hand, monkeypatch):
    monkeypatch.setattr(token_alignment, "LINK_BLOCK", 3)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    overlaps = token_alignment.token_links(docs, tokenizers).collect()
    assert sorted((r["doc_id"], r["a_position"], r["b_position"]) for r in overlaps) == [(i, x, y) for i, (_, _, links, _) in enumerate(by_hand) for x, y in links]
    assert sum(r["common_bytes"] for r in overlaps) == sum(len(t.encode()) + 1 for t, (a, *_) in zip(TEXTS, by_hand) if a)
    mates = Counter((r["doc_id"], r["a_token"], r["b_token"]) for r in token_alignment.token_links(docs, tokenizers, same_group=True).collect())
    assert mates == Counter((i, x, y) for i, (*_, groups) in enumerate(by_hand) for xs, ys in groups for x in xs for y in ys)


def test_group_links_are_counted_from_the_product(tokenizers, by_hand, monkeypatch):
    monkeypatch.setattr(token_alignment, "LINK_BLOCK", 3)
    aligned = token_alignment.Alignment(tokenizers.encoders(), [text or "" for text in TEXTS])
    assert aligned.group_links().tolist() == [sum(len(x) * len(y) for x, y in groups) for *_, groups in by_hand]


def test_long_text_and_empty_table(spark, tokenizers):
    rng = np.random.default_rng(1)
    text = "".join(rng.choice(["ab", " ", "é", "\n", "!", "\x1c", "12", "the "], 150_000))
    model = Tokenizer.from_buffer(tokenizers.byte_level)
    a, _ = tokenizers.encoders().encode(text)
    assert a.tolist() == model.encode(" " + text, add_special_tokens=False).ids
    assert token_alignment.describe_alignment(spark.createDataFrame([], "doc_id long, text string"), tokenizers).collect() == []


def test_products_equal_dense_ones():
    rng = np.random.default_rng(2)
    dense = (rng.random((7, 9)) < 0.3).astype(int), (rng.random((9, 5)) < 0.4).astype(int)
    a, b = (Incidence(np.concatenate(([0], np.cumsum(m.sum(axis=1)))), np.nonzero(m)[1], m.shape[1]) for m in dense)
    rows, columns, values = a.times(b)
    out = np.zeros((7, 5), int)
    out[rows, columns] = values
    assert (out == dense[0] @ dense[1]).all() and (a.times_dense(dense[1]) == out).all()
    assert (a.transposed().times_dense(np.eye(7, dtype=int)) == dense[0].T).all()
