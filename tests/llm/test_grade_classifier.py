"""Grades of texts that were not learned from."""

import numpy as np

from tillroll.llm import grade_classifier


def test_held_out_grades(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(900):
        words = ["".join(rng.choice(list("abcdefg"), rng.integers(2, 8))) for _ in range(rng.integers(30, 90))]
        if i % 3 < 2:
            words = [w + "!" * (rng.random() < (0.9 if i % 3 == 0 else 0.3)) for w in words]
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows + [(1000, None), (1001, ""), (None, "x"), (5, "y " * 50_000)], "doc_id long, text string")
    grader = grade_classifier.learn_grades(docs, spark.createDataFrame([(i, i % 3) for i in range(600)] + [(None, 1), (4, None)], "doc_id long, grade int"))
    assert (np.diff(grader.thresholds) > 0).all()
    got = grade_classifier.grade(docs, grader).collect()
    assert len(got) == len(rows) + 4
    unseen = [r for r in got if r["doc_id"] is not None and 600 <= r["doc_id"] < 900]
    assert np.mean([round(r["expected_grade"]) == r["doc_id"] % 3 for r in unseen]) > 0.9
    assert all(r["above"][0] >= r["above"][1] for r in got)


def test_without_ratings_or_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    grader = grade_classifier.learn_grades(docs, spark.createDataFrame([], "doc_id long, grade int"))
    assert [tuple(r) for r in grade_classifier.grade(docs, grader).collect()] == [(1, 0.0, [])]
    assert grade_classifier.grade(docs.limit(0), grader).collect() == []
