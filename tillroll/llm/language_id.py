"""Tell the language of texts with a string kernel.

Two texts are as alike as the byte sequences that both hold: the kernel counts
the distinct sequences of one to four bytes that occur in both, divided by the
geometric mean of how many each holds.  A sample of texts of known language is
described by its kernel values with a few landmark texts (Nyström's method),
and one ridge regression per language is fitted on them.

As the kernel is a product of presence rows, landmarks and regressions fold
into one matrix with a row per sequence; a batch of texts is scored by a single
product with it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import bytetext
from tillroll.llm.incidence import Incidence

#: Sequences of 1 to so many bytes count; they share so many columns by a hash.
LONGEST = 4
COLUMNS = 1 << 16

#: At most so many texts are learned from in all and of one language, equally many
#: of each as far as they last; the first of them are the landmarks.
EXAMPLES = 2048
EXAMPLES_OF_ONE = 1000
LANDMARKS = 384

UNKNOWN = "und"
_TEXTS_AT_ONCE = 128


def presence(column: pa.Array):
    """(first row, end row, text-by-sequence matrix) for slices of a binary column."""
    for row, end, data, offsets in bytetext.text_slices(column):
        for start in range(0, end - row, _TEXTS_AT_ONCE):
            bounds = offsets[start:start + _TEXTS_AT_ONCE + 1]
            part, sizes = data[bounds[0]:bounds[-1]].astype(np.uint32), np.diff(bounds)
            cells = np.zeros(len(sizes) * COLUMNS, bool)
            base = np.repeat(np.arange(len(sizes)) * COLUMNS, sizes)
            left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(part))
            code = np.zeros(len(part), np.uint32)
            for length in range(1, LONGEST + 1):
                code = (code[:len(part) - length + 1] << np.uint32(8)) | part[length - 1:]
                column_of = (code + np.uint32(length)) * np.uint32(2654435761) >> np.uint32(16)
                whole = left[:len(code)] >= length
                cells[(base[:len(code)] + column_of)[whole]] = True
                if len(part) <= length:
                    break
            found = np.flatnonzero(cells)
            yield row + start, row + start + len(sizes), Incidence(np.searchsorted(found, np.arange(len(sizes) + 1) * COLUMNS), found % COLUMNS, COLUMNS)


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Kernel values of all pairs of two stacks of packed presence rows."""
    shared, step = np.zeros((len(a), len(b)), np.float32), 512
    for start in range(0, a.shape[1], step):
        x, y = (np.unpackbits(m[:, start:start + step], axis=1).astype(np.float32) for m in (a, b))
        shared += x @ y.T
    sizes = [np.maximum(np.bitwise_count(m).sum(axis=1, dtype=np.int64), 1) for m in (a, b)]
    return shared / np.sqrt(np.outer(*sizes))


@dataclass
class LanguageModel:
    languages: list[str]
    #: One row per column of the presence matrix, one column per language.
    weights: np.ndarray
    #: How sharply differences of scores turn into probabilities.
    sharpness: float

    def probabilities(self, texts: Incidence) -> np.ndarray:
        scores = texts.times_dense(self.weights) / np.sqrt(np.maximum(np.diff(texts.starts), 1))[:, None]
        return _shares(scores, self.sharpness)


def _shares(scores: np.ndarray, sharpness: float) -> np.ndarray:
    raised = np.exp(sharpness * (scores - scores.max(axis=1, keepdims=True)))
    return raised / raised.sum(axis=1, keepdims=True)


def fit_model(rows: np.ndarray, languages: np.ndarray, landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit on packed presence rows; the first ``landmarks`` of them become the landmarks.

    The ridge and the sharpness of the probabilities are those that predict
    every fourth row best from the others.
    """
    names, of_row = np.unique(languages, return_inverse=True)
    targets = np.eye(len(names))[of_row]
    marks = rows[:landmarks]
    # Landmarks with almost the same sequences add no direction of their own.
    values, vectors = np.linalg.eigh(kernel(marks, marks).astype(np.float64))
    usable = values > 1e-6 * values.max()
    to_features = vectors[:, usable] / np.sqrt(values[usable])
    features = kernel(rows, marks) @ to_features

    def ridge(chosen: np.ndarray, penalty: float) -> np.ndarray:
        x = features[chosen]
        return np.linalg.solve(x.T @ x + penalty * np.eye(x.shape[1]), x.T @ targets[chosen])

    held_out = np.arange(len(rows)) % 4 == 3
    best = (np.inf, 1.0, 1.0)
    for penalty in 10.0 ** np.arange(-3, 2) if held_out.any() else ():
        scores = features[held_out] @ ridge(~held_out, penalty)
        for sharpness in 2.0 ** np.arange(0, 7):
            surprise = -np.log(np.maximum(_shares(scores, sharpness)[targets[held_out] > 0], 1e-12)).mean()
            best = min(best, (surprise, penalty, sharpness))
    by_mark = to_features @ ridge(np.ones(len(rows), bool), best[1])
    by_mark /= np.sqrt(np.maximum(np.bitwise_count(marks).sum(axis=1, dtype=np.int64), 1))[:, None]
    weights = np.concatenate([np.unpackbits(marks[:, i:i + 512], axis=1).T.astype(np.float32) @ by_mark for i in range(0, marks.shape[1], 512)])
    return LanguageModel(names.tolist(), weights.astype(np.float32), best[2])


def _texts(docs: DataFrame, text_col: str):
    return F.lower(F.coalesce(text_col, F.lit(""))).alias("_text")


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang", examples: int = EXAMPLES) -> LanguageModel | None:
    """A model of the languages named in ``docs``, or None where there are none.

    Rows without an id or a language teach nothing.  The sample takes rows in
    the order of a hash of their id; of rows with equal id and language, one.
    """
    named = docs.where(F.col(id_col).isNotNull() & F.col(language_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(language_col).cast("string").alias("_lang"))
    most = min(examples, EXAMPLES_OF_ONE)
    # Of a common language only the lowest hashes, some four times as many rows as needed, go to the task that ranks them.
    common = named.groupBy("_lang").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 4 * most)
    low = F.xxhash64("_id") / F.lit(2.0 ** 63) < 8 * most / F.col("_n") - 1
    named = named.join(F.broadcast(common), "_lang", "left").where(F.coalesce(low, F.lit(True))).select("_id", "_lang")
    by_hash = Window.partitionBy("_lang").orderBy(F.xxhash64("_id"), "_id")
    sample = (named.withColumn("_rank", F.row_number().over(by_hash)).where(F.col("_rank") <= most)
              .orderBy("_rank", F.xxhash64("_id", "_lang"), "_id", "_lang").limit(examples)
              .groupBy("_id", "_lang").agg(F.min("_rank").alias("_rank")))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(language_col).cast("string").alias("_lang"), _texts(docs, text_col)).join(F.broadcast(sample), ["_id", "_lang"])

    def run(batches):
        for batch in batches:
            for row, end, found in presence(bytetext.binary_column(batch, "_text")):
                cells = np.zeros((end - row, COLUMNS), bool)
                cells[found.row_of_entries(), found.columns] = True
                packed = pa.array([bits.tobytes() for bits in np.packbits(cells, axis=1)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(c.slice(row, end - row) for c in batch.columns[:3]), packed], names=["_rank", "_id", "_lang", "cells"])

    kind = dict(docs.dtypes)[id_col]
    found = (texts.select("_rank", "_id", "_lang", "_text").mapInArrow(run, f"_rank int, _id {kind}, _lang string, cells binary")
             .groupBy("_rank", "_id", "_lang").agg(F.min("cells").alias("cells")).orderBy("_rank", F.xxhash64("_id", "_lang"), "_id", "_lang").toArrow())
    if not found.num_rows:
        return None
    rows = np.frombuffer(b"".join(found["cells"].to_pylist()), np.uint8).reshape(found.num_rows, -1)
    return fit_model(rows, np.array(found["_lang"].to_pylist()))


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``language`` and that language's probability.

    Texts that are null or hold no letter, and all texts without a model, have
    the language "und" and the probability 0.
    """
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("_letters"), _texts(docs, text_col))
    if model is None:
        return texts.select(F.col("_id").alias(id_col), F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("probability"))

    def run(batches):
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for row, end, found in presence(bytetext.binary_column(batch, "_text")):
                letters = batch.column(1).slice(row, end - row).to_numpy(zero_copy_only=False)
                shares = model.probabilities(found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(names[np.where(letters, shares.argmax(axis=1), len(names) - 1)], pa.string()),
                     pa.array(np.where(letters, shares.max(axis=1), 0.0).astype(np.float64))], names=["_id", "language", "probability"])

    return texts.mapInArrow(run, f"_id {kind}, language string, probability double").withColumnRenamed("_id", id_col)
