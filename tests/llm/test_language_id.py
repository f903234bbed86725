"""The kernel against sets of byte sequences, and held-out accuracy on made-up languages."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillroll.llm import language_id

SYLLABLES = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["sch", "ung", "ei", "ter"], "cc": ["é", "eau", "ou", "ment"], "dd": ["的", "是", "不", "了"]}


def packed(texts):
    rows = []
    for row, end, found in language_id.presence(pa.array([t.encode() for t in texts], pa.large_binary())):
        cells = np.zeros((end - row, language_id.COLUMNS), bool)
        cells[found.row_of_entries(), found.columns] = True
        rows.append(np.packbits(cells, axis=1))
    return np.concatenate(rows)


def test_kernel_counts_common_sequences():
    texts = ["abcab", "xabc", "", "é", "abcab" * 40, "q"] + ["ab"] * 200
    sets = [{t.encode()[i:i + n] for n in range(1, 5) for i in range(len(t.encode()) - n + 1)} for t in texts]
    want = np.array([[len(a & b) / max(1, len(a) * len(b)) ** 0.5 for b in sets] for a in sets])
    rows = packed(texts)
    assert np.allclose(language_id.kernel(rows, rows), want, atol=1e-5)


def test_folded_weights_equal_the_kernel_form():
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(SYLLABLES[k], 9)) for k in SYLLABLES for _ in range(20)]
    rows, names = packed(texts), np.repeat(list(SYLLABLES), 20)
    mixed = rng.permutation(80)
    model = language_id.fit_model(rows[mixed], names[mixed], landmarks=30)
    _, _, found = next(language_id.presence(pa.array([t.encode() for t in texts], pa.large_binary())))
    sizes = np.bitwise_count(rows).sum(axis=1, dtype=np.int64)
    direct = np.unpackbits(rows, axis=1).astype(np.float32) @ model.weights / np.sqrt(sizes)[:, None]
    assert np.allclose(found.times_dense(model.weights) / np.sqrt(sizes)[:, None], direct, atol=1e-4)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    made = []
    for i in range(600):
        lang = ["aa", "aa", "aa", "aa", "bb", "cc", "dd"][i % 7]
        made.append((i, " ".join("".join(rng.choice(SYLLABLES[lang], 2)) for _ in range(rng.integers(2, 60))), lang, "language"))
    odd = [(700, None, None, ""), (701, "", "aa", ""), (702, "12 !?", None, ""), (703, "kalo " * 100_000, None, ""), (None, "schung", None, ""), (5, "eaument ou", None, ""), (704, "ф", None, "")]
    docs = spark.createDataFrame(made + odd, "doc_id long, text string, lang string, language string")
    model = language_id.learn_languages(docs.where("doc_id < 400 OR doc_id > 699"))
    assert model.languages == ["aa", "bb", "cc", "dd"]
    rows = language_id.identify(docs, model).collect()
    assert len(rows) == len(made) + len(odd) and all(0 <= r["probability"] <= 1 for r in rows)
    got = {r["doc_id"]: r["language"] for r in rows if r["doc_id"] != 5}
    assert np.mean([got[i] == lang for i, _, lang, _ in made if i >= 400]) >= 0.99
    assert (got[700], got[701], got[702], got[703], got[None]) == ("und", "und", "und", "aa", "bb")
    assert got[704] in model.languages


def test_a_rare_language_is_learned_beside_a_common_one(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "IF(id % 1000 = 0, concat('schung ei ', id), concat('kalo miru ', id)) AS text", "IF(id % 1000 = 0, 'bb', 'aa') AS lang")
    model = language_id.learn_languages(docs, examples=64)
    assert {r["language"] for r in language_id.identify(docs.where("doc_id % 1000 = 0"), model).collect()} == {"bb"}


def test_common_languages_keep_the_texts_that_come_first_by_hash(spark, monkeypatch):
    monkeypatch.setattr(language_id, "EXAMPLES_OF_ONE", 60)
    chosen = []
    monkeypatch.setattr(language_id, "fit_model", lambda rows, names, **_: chosen.append((rows, names)))
    docs = spark.range(4000).selectExpr("id AS doc_id", "concat('kalo ', id) AS text", "IF(id % 100 = 0, 'bb', 'aa') AS lang")
    language_id.learn_languages(docs)
    first = docs.where("lang = 'aa'").orderBy(F.xxhash64("doc_id")).limit(60).collect()
    rows, names = chosen[0]
    assert (names == "aa").sum() == 60 and (names == "bb").sum() == 40
    assert sorted(r.tobytes() for r in rows[names == "aa"]) == sorted(r.tobytes() for r in packed([r["text"] for r in first]))


def test_without_known_languages(spark):
    docs = spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string")
    assert language_id.learn_languages(docs) is None
    assert [tuple(r) for r in language_id.identify(docs, None).collect()] == [(1, "und", 0.0)]
    assert language_id.identify(docs.limit(0), None).collect() == []
