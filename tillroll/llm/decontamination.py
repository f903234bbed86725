"""Find benchmark passages in a corpus by winnowed word fingerprints.

A benchmark item is covered by windows of ``window_words`` words (a shorter
item is one window).  Of each window, on either side, the smallest hash of its
``gram_words``-word grams is its fingerprint, so equal windows always have
equal fingerprints and every shared span of at least a window is found.
Documents are read once:

1. a fixed-size filter of the benchmark's fingerprints drops nearly all
   document windows where they are read;
2. the rest join the benchmark's windows on fingerprint and words, exactly;
3. per document, hit windows extend to the union of the words they cover.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import bytetext
from tillroll.llm.tables import KeyFilter, row_keys
from tillroll.session import stored

WINDOW_WORDS = 13
GRAM_WORDS = 6

_WINDOW = "array<struct<start:int,length:int,fingerprint:bigint,words:binary>>"


def _word_bytes() -> np.ndarray:
    """Digits, a-z and everything beyond ASCII, after lower-casing."""
    table = np.zeros(256, bool)
    table[48:58] = table[97:123] = table[128:] = True
    return table


def _windows(batches, lengths, keep, gram_words, passed):
    """Per text: its number of words and the windows that ``keep`` passes.

    ``lengths`` lists the window lengths; None means the benchmark side, where
    every text has the one length that its own size asks for.
    """
    is_word, lower = _word_bytes(), bytetext.lower_ascii()
    for batch in batches:
        column = bytetext.binary_column(batch, "_text")
        for row, end, data, offsets in bytetext.text_slices(column):
            data = lower[data]
            starts, ends, first = bytetext.word_spans(is_word[data], offsets)
            words = bytetext.SpanHashes(data).of(starts, ends)
            n_words = np.diff(first)
            text_end = np.repeat(first[1:], n_words)
            found = []
            for length in lengths or range(1, WINDOW_WORDS + 1):
                fingerprints = _fingerprints(words, length, min(gram_words, length))
                at = np.arange(len(fingerprints))
                inside = at + length <= text_end[:len(at)]
                if lengths is None:
                    size = np.repeat(n_words, n_words)[:len(at)]
                    inside &= (size >= length) if length == WINDOW_WORDS else (size == length)
                at = at[inside]
                if keep is not None:
                    at = at[keep.maybe(fingerprints[at])]
                found.append((at, np.full(len(at), length), fingerprints[at]))
            at, length, fingerprints = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(at, kind="stable")
            at, length, fingerprints = at[order], length[order], fingerprints[order]
            texts = [b" ".join(data[starts[j]:ends[j]].tobytes() for j in range(i, i + n)) for i, n in zip(at.tolist(), length.tolist())]
            text_of = np.searchsorted(first, at, side="right") - 1
            windows = bytetext.lists_of(np.bincount(text_of, minlength=end - row), {
                "start": pa.array((at - first[text_of]).astype(np.int32)), "length": pa.array(length.astype(np.int32)),
                "fingerprint": pa.array(fingerprints.view(np.int64)), "words": pa.array(texts, pa.binary())})
            yield pa.RecordBatch.from_arrays(
                [batch.column(i).slice(row, end - row) for i in range(len(passed))] + [pa.array(n_words.astype(np.int64)), windows],
                names=[*passed, "n_words", "windows"])


def _fingerprints(words: np.ndarray, length: int, gram_words: int) -> np.ndarray:
    """Smallest gram hash of every window of ``length`` words."""
    grams = len(words) - gram_words + 1
    if grams <= 0:
        return np.zeros(0, np.uint64)
    hashes = np.full(grams, length, np.uint64)
    for j in range(gram_words):
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + words[j:j + grams]
    return bytetext.sliding_min(bytetext.mix(hashes), length - gram_words + 1)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", gram_words: int = GRAM_WORDS) -> DataFrame:
    """One row per document row: id, ``n_words``, ``n_hit`` and the ``items`` it shares windows with.

    Null and word-less texts have no words and no hits; repeated documents are
    rated each for itself; items without words match nothing; items with a
    null id count for ``n_hit`` but are not listed.  ``items`` is sorted as
    strings.  Other columns of either table are not read.
    """
    item_windows = (
        benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("_text"))
        .mapInArrow(lambda b: _windows(b, None, None, gram_words, ["item"]), f"item string, n_words bigint, windows {_WINDOW}")
        .select("item", F.explode("windows").alias("w"))
        .groupBy("w.fingerprint", "w.length", "w.words").agg(F.collect_set("item").alias("window_items")))
    item_windows = stored(item_windows, "benchmark-windows")
    lengths = [r["length"] for r in item_windows.select("length").distinct().collect()] or [WINDOW_WORDS]
    keep = KeyFilter.of(item_windows.select("fingerprint").distinct(), "fingerprint")
    candidates = (
        docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .mapInArrow(lambda b: _windows(b, lengths, keep, gram_words, ["_row", "_id"]),
                    f"_row bigint, _id {dict(docs.dtypes)[id_col]}, n_words bigint, windows {_WINDOW}")
        .select("_row", "_id", "n_words", F.explode_outer("windows").alias("w"))
        .select("_row", "_id", "n_words", "w.*"))
    hits = (candidates.join(item_windows, ["fingerprint", "length", "words"], "left")
            .groupBy("_row").agg(
                F.first("_id").alias(id_col), F.first("n_words").alias("n_words"),
                F.collect_set(F.when(F.col("window_items").isNotNull(), F.struct("start", "length"))).alias("hit"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("window_items")))).alias("items")))
    covered = F.aggregate(
        F.array_sort("hit"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto")),
        lambda acc, w: F.struct(
            (acc["n"] + F.greatest(F.lit(0), w["start"] + w["length"] - F.greatest(acc["upto"], w["start"]))).cast("long").alias("n"),
            F.greatest(acc["upto"], w["start"] + w["length"]).alias("upto")))
    return hits.select(id_col, "n_words", covered["n"].alias("n_hit"), "items")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words lie in benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that are contaminated."""
    keys = [c.alias(f"_key_{i}") for i, c in enumerate(row_keys(id_col, text_col))]
    found = find_contamination(docs.select(F.struct(*keys).alias("_key"), F.col(text_col).alias("_text")), benchmark, "_key", "_text")
    bad = found.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select("_key.*").distinct()
    return docs.select("*", *keys).join(bad, ["_key_0", "_key_1"], "left_anti").select(docs.columns)
