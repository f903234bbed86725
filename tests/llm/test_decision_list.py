"""Text statistics against plain counting, and rules learned from labelled rows."""

import re
from collections import Counter

import numpy as np

from tillroll.llm import decision_list

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_counting(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_statistics_equal_counting(spark):
    texts = [None, "", " \n\t", "a", "a b c", "a b c a b c", "x x x x", "a b c d a b c\nq\n\nq\n q", "é 漢 🙂 | # <b> && $%*\x0bz\x85   y", "one\r\ntwo\r\none\r\n",
             "p q r " * 4000 + "end", " ".join(f"w{i}" for i in range(3000)) + " w1 w2 w3", "ALL CAPS!! NOW!!"]
    frame = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = decision_list.rate(frame, []).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted((r["doc_id"], *(r[c] for c in columns)) for r in got) == sorted((i // 2, *by_counting(t)) for i, t in enumerate(texts))
    assert all(r["kept"] == (not r["base_failed"]) for r in got)


def test_rules_reject_what_labels_call_poor(spark):
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("abcdefgh"), rng.integers(2, 9)))
    rows, labels = [], []
    for i in range(600):
        words = [word() for _ in range(60 + i % 50)]
        poor = i % 5 == 0
        if poor:
            words = [w.upper() + "!!" for w in words] if i % 2 else [w + "&|" for w in words]
        rows.append((i, " ".join(words)))
        labels.append((i, 0 if poor else 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rules = decision_list.learn_rules(docs, spark.createDataFrame(labels[:400] + [(None, 0), (7, None)], "doc_id long, quality int"))
    assert rules
    kept = {r["doc_id"] for r in decision_list.drop_poor(docs, rules).collect()}
    assert kept == {i for i, q in labels if q == 1}


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    rules = decision_list.learn_rules(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert rules == [] and decision_list.drop_poor(docs, rules).collect() == []
