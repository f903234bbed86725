"""Grade text with an ordinal regression on hashed text.

All grades share one weight vector over hashed pieces of text (runs of four
bytes, and the text's length and repetitiveness in steps); ordered thresholds
on its score part the grades.  The probability of a grade above k is the
logistic function of the score minus threshold k, which gives the expected
grade and the probability of a good one for selection.

The weights are fitted on a bounded sample of graded rows; every document is graded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import bytetext

BUCKETS = 1 << 16
PIECE_BYTES = 4

#: At most so many graded rows, in the order of a hash of their id, are learned from.
GRADED_ROWS = 5000
ROUNDS = 150

#: Shares of pieces are small numbers; this brings them to the size of the other features.
SCALE = 30.0


def _features(batch: pa.RecordBatch):
    """(first row, end row, bucket of every piece, bounds by text, two step features per text)."""
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    for row, end, data, offsets in bytetext.text_slices(bytetext.binary_column(batch, "_text")):
        padded = np.concatenate((data, np.zeros(PIECE_BYTES, np.uint8))).astype(np.uint32)
        pieces = sum(padded[i:i + len(data)] << np.uint32(8 * i) for i in range(PIECE_BYTES))
        pieces = (pieces * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64)
        starts, ends, first = bytetext.word_spans(~space[data], offsets)
        words = bytetext.SpanHashes(data).of(starts, ends) if len(data) else np.zeros(0, np.uint64)
        same = np.concatenate(([0], np.cumsum(np.append(False, words[1:] == words[:-1]))))[:len(words) + 1]
        n_words = np.maximum(np.diff(first), 1)
        length = np.minimum(np.log2(1 + np.diff(offsets)), 31).astype(np.int64)
        repeats = (8 * (same[first[1:]] - same[first[:-1]]) / n_words).astype(np.int64)
        yield row, end, pieces, offsets, np.stack((BUCKETS + length, BUCKETS + 32 + np.minimum(repeats, 8)), axis=1)


@dataclass
class Grader:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold, a column per threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -60, 60)))


def fit_grader(rows: np.ndarray, features: np.ndarray, values: np.ndarray, grades: np.ndarray, rounds: int = ROUNDS) -> Grader:
    """Maximum likelihood of grades 0, 1, ... by gradient steps; ``rows`` names the text of each value."""
    levels = int(grades.max(initial=0))
    size = BUCKETS + 64
    n = len(grades)
    at_least = np.array([(grades > k).mean() for k in range(levels)]).clip(1e-3, 1 - 1e-3)
    first = np.log(1 / at_least - 1)
    # Thresholds stay ordered: each is the one before plus a positive gap.
    free = np.concatenate((first[:1], np.log(np.maximum(np.diff(first), 1e-2))))
    weights, moments = np.zeros(size), [np.zeros((2, size)), np.zeros((2, levels))]
    for step in range(1, rounds + 1 if levels else 1):
        thresholds = np.cumsum(np.append(free[:1], np.exp(free[1:])))
        scores = np.bincount(rows, values * weights[features], minlength=n)
        upto = np.column_stack((np.zeros(n), 1 / (1 + np.exp(np.clip(scores[:, None] - thresholds, -60, 60))), np.ones(n)))
        low, high = upto[np.arange(n), grades], upto[np.arange(n), grades + 1]
        share = np.maximum(high - low, 1e-9)
        back = (1 - low - high) / n
        slope = np.zeros((n, levels + 2))
        slope[np.arange(n), grades + 1] -= high * (1 - high) / share
        slope[np.arange(n), grades] += low * (1 - low) / share
        by_threshold = slope[:, 1:-1].mean(axis=0)
        tail = np.cumsum(by_threshold[::-1])[::-1]
        gradients = (np.bincount(features, values * back[rows], minlength=size) + 1e-5 * weights, np.append(tail[:1], tail[1:] * np.exp(free[1:])))
        for parameter, gradient, moment in zip((weights, free), gradients, moments):
            moment[0] += 0.1 * (gradient - moment[0])
            moment[1] += 0.01 * (gradient ** 2 - moment[1])
            parameter -= 0.05 * (moment[0] / (1 - 0.9 ** step)) / (np.sqrt(moment[1] / (1 - 0.99 ** step)) + 1e-7)
    return Grader(weights.astype(np.float32), np.cumsum(np.append(free[:1], np.exp(free[1:]))) if levels else np.zeros(0))


def learn_grades(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade", graded_rows: int = GRADED_ROWS) -> Grader:
    """Fit on rated documents with grades from 0 up; null ids and grades are left out."""
    sample = (ratings.where(F.col(grade_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(grade_col).cast("int").alias("_grade"))
              .orderBy(F.xxhash64("_id"), "_id", "_grade").limit(graded_rows).dropDuplicates(["_id"]))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(sample), "_id").select("_id", "_grade", "_text")

    def run(batches):
        for batch in batches:
            for row, end, pieces, bounds, steps in _features(batch):
                found = [np.unique(pieces[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row), batch.column(1).slice(row, end - row),
                    pa.array([np.append(f, s).astype("<i4").tobytes() for (f, _), s in zip(found, steps)], pa.binary()),
                    pa.array([np.append(SCALE * c / max(1, c.sum()), (1.0, 1.0)).astype("<f4").tobytes() for _, c in found], pa.binary())], names=["_id", "_grade", "features", "values"])

    kind = dict(docs.dtypes)[id_col]
    rows = texts.mapInArrow(run, f"_id {kind}, _grade int, features binary, values binary").limit(2 * graded_rows).toArrow()
    rows = sorted(zip(*(rows[c].to_pylist() for c in ("_id", "_grade", "features", "values"))))
    features = [np.frombuffer(r[2], "<i4") for r in rows]
    return fit_grader(np.repeat(np.arange(len(rows)), [len(f) for f in features]), np.concatenate([np.zeros(0, np.int32), *features]),
                      np.concatenate([np.zeros(0, np.float32), *(np.frombuffer(r[3], "<f4") for r in rows)]), np.array([r[1] for r in rows], np.int64))


def grade(docs: DataFrame, grader: Grader, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``expected_grade`` and ``above``.

    ``above[k]`` is the probability of a grade over k.  Null texts count as
    empty.  A grader that has seen one grade only gives 0 and an empty list.
    """
    def run(batches):
        for batch in batches:
            for row, end, pieces, bounds, steps in _features(batch):
                sums = np.concatenate(([0.0], np.cumsum(grader.weights[pieces], dtype=np.float64)))
                scores = SCALE * (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1) + grader.weights[steps].sum(axis=1)
                above = grader.above(scores)
                lists = pa.ListArray.from_arrays(pa.array((np.arange(end - row + 1) * above.shape[1]).astype(np.int32)), pa.array(above.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(above.sum(axis=1)), lists], names=["_id", "expected_grade", "above"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInArrow(
        run, f"_id {kind}, expected_grade double, above array<double>").withColumnRenamed("_id", id_col)
