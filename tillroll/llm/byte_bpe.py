"""Byte-level BPE encoding of whole texts, long ones in overlapping chunks.

A text longer than a chunk is cut at fixed places into chunks that overlap.
Each chunk is pre-tokenised for itself, starting in the middle of whatever
stands there, so its first boundaries may be wrong.  Once both chunks of an
overlap have a boundary at the same place, they agree from there on; that is
where they are stitched.  The pieces between the stitches are then encoded in
parallel and joined.  A stitch lies between a visible character and white
space, where a piece gives the same tokens as within its text; every overlap
is made long enough to hold one.

Token ids are packed as little-endian unsigned 32-bit integers, as trainers
read them.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.worker import kept

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file (``base64 token, space, id`` per line) and its split pattern."""

    ranks: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read on the driver; the workers get the contents, so they need no copy of the file."""
        with open(path, "rb") as file:
            return cls(file.read(), pattern)

    def tokens(self) -> dict[bytes, int]:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}


def encoder(vocabulary: Vocabulary):
    import tiktoken

    return kept(("byte-level encoder", vocabulary), lambda: tiktoken.Encoding(
        "corpus", pat_str=vocabulary.pattern, mergeable_ranks=vocabulary.tokens(), special_tokens={}))


def _parts(batches, rows: int = 512):
    """Batches of few rows, so that results do not pile up beside their texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def encode_text(vocabulary: Vocabulary, text: str) -> bytes:
    return np.asarray(encoder(vocabulary).encode_to_numpy(text, disallowed_special=()), "<u4").tobytes()


def _chunks(batches, pattern: str, chunk: int, overlap: int):
    """Overlapping chunks, each with its boundaries in the overlap before and after it."""
    import regex

    split, stitch = regex.compile(pattern), regex.compile(r"\S\s")
    for batch in batches:
        for row, id_value, text in zip(*(batch.column(i) for i in range(3))):
            text, starts = text.as_py(), []
            ends = []
            for start in range(0, len(text), chunk):
                found = stitch.search(text, start + chunk + overlap)
                starts.append(start)
                ends.append(found.end() if found else len(text))
                if not found:
                    break
            heads, tails = [], []
            for i, (start, end) in enumerate(zip(starts, ends)):
                # The last match may go on beyond the chunk, so its end is no boundary.
                bounds = [start + m.start() for m in split.finditer(text[start:end])]
                upto = ends[i - 1] if i else start
                good = [b for b in bounds if b > start and not text[b - 1].isspace() and text[b].isspace()]
                heads.append([b for b in good if b < upto])
                tails.append([b for b in good if i + 1 < len(starts) and b >= starts[i + 1]])
            n = len(starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row.as_py()] * n, pa.int64()), pa.array([id_value.as_py()] * n, id_value.type), pa.array(range(n), pa.int32()), pa.array(starts, pa.int64()),
                 pa.array([text[a:b] for a, b in zip(starts, ends)], pa.string()), pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))],
                names=["_row", "_id", "chunk", "start", "text", "head", "tail"])


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text",
           chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """One row per document row: its id and ``ids``, the packed token ids.

    Null and empty texts have no tokens.  Strings that look like special
    tokens are ordinary text.  Repeated rows are encoded each for itself.
    """
    id_type, pattern = dict(docs.dtypes)[id_col], vocabulary.pattern
    texts = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches):
        for batch in _parts(batches):
            ids = pa.array([encode_text(vocabulary, text.as_py()) for text in batch.column(batch.num_columns - 1)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], names=[*batch.schema.names[:-1], "ids"])

    short = texts.where(F.length("text") <= chunk_chars).select("_id", "text").mapInArrow(run, f"_id {id_type}, ids binary")
    in_text = Window.partitionBy("_row").orderBy("chunk")
    first_common = lambda a, b: F.array_min(F.array_intersect(a, b))
    cut_from = F.coalesce(first_common(F.lag("tail").over(in_text), F.col("head")), F.col("start"))
    cut_to = first_common(F.col("tail"), F.lead("head").over(in_text))
    pieces = (
        texts.where(F.length("text") > chunk_chars)
        .mapInArrow(lambda b: _chunks(b, pattern, chunk_chars, overlap_chars),
                    f"_row bigint, _id {id_type}, chunk int, start bigint, text string, head array<bigint>, tail array<bigint>")
        .select("_row", "_id", "chunk", "start", "text", cut_from.alias("cut_from"), cut_to.alias("cut_to"))
        .select("_row", "_id", "chunk", F.expr("""substring(text, cast(cut_from - start + 1 as int),
            cast(coalesce(cut_to - cut_from, length(text)) as int))""").alias("text"))
        .repartition("_row", "chunk"))
    long = (pieces.mapInArrow(run, f"_row bigint, _id {id_type}, chunk int, ids binary")
            .groupBy("_row").agg(F.first("_id").alias("_id"), F.expr("listagg(ids) WITHIN GROUP (ORDER BY chunk)").alias("ids")))
    return short.union(long.select("_id", "ids")).withColumnRenamed("_id", id_col)


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes its packed ids stand for; null ids decode to none."""
    def run(batches):
        tokens = sorted(vocabulary.tokens().items(), key=lambda item: item[1])
        table = [b""] * (tokens[-1][1] + 1)
        for token, rank in tokens:
            table[rank] = token
        for batch in _parts(batches):
            at = batch.schema.get_field_index(ids_col)
            decoded = pa.array([b"".join(map(table.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4").tolist())) for ids in batch.column(at)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, decoded_col])

    others = encoded.select([c for c in encoded.columns if c != decoded_col])
    schema = ", ".join(f"`{name}` {kind}" for name, kind in others.dtypes)
    return others.mapInArrow(run, f"{schema}, `{decoded_col}` binary")
