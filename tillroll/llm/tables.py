"""Shared steps of the corpus operators: stored results, row keys, fixed-size key filters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def row_keys(id_col: str, text_col: str) -> list[Column]:
    """Two longs that find a row again by its content.

    Rows equal in id and text share their key and so their result.
    """
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("_key_id"),
            F.xxhash64(F.col(id_col), F.col(text_col)).alias("_key_text")]


class KeyFilter:
    """A bitmap over 64-bit keys: says "maybe" or "surely not".

    Its size is set by the number of keys, up to ``max_log2_bits`` (16 MB by
    default), so it can always be sent to every task.  With more keys it
    passes more strangers, which the exact join after it drops.  Keys may be
    minima of hashes, which are small numbers, so slots come from low bits; the
    lowest is left out, as callers may fix it.
    """

    def __init__(self, words: np.ndarray, log2_bits: int) -> None:
        self.words, self.mask = words, np.uint64((1 << log2_bits) - 1)

    @classmethod
    def of(cls, keys: DataFrame, column: str, max_log2_bits: int = 27) -> KeyFilter:
        log2_bits = min(max(16, (16 * keys.count()).bit_length()), max_log2_bits)
        slot = F.shiftrightunsigned(F.col(column), 1).bitwiseAND(F.lit((1 << log2_bits) - 1))
        found = (keys.select(F.shiftright(slot, 6).alias("word"), F.expr("1L").alias("one"), (slot % 64).cast("int").alias("bit"))
                 .select("word", F.expr("shiftleft(one, bit)").alias("mask"))
                 .groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow())
        words = np.zeros(1 << (log2_bits - 6), np.uint64)
        words[found["word"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
        return cls(words, log2_bits)

    def maybe(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> np.uint64(1) & self.mask
        return (self.words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
