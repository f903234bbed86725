"""Align the tokens that two tokenizers make of the same text.

Each tokenizer's tokens share out the bytes of a text.  As sparse token-by-byte
matrices A and B, the product A·Bᵀ holds a link for every pair of tokens with
common bytes.  Where tokens of both end at the same byte, the text is cut into
groups; the product of the two token-by-group matrices links all tokens of a
group.  Links carry what one model knows about its tokens over to the other's.

Texts are aligned in blocks of a quarter of a megabyte, so memory depends on the
block (or one text, if that is longer).  How common a link is across the
corpus is counted per slice of a few megabytes first, so a frequent pair of tokens
reaches the shuffle once per slice and not once per document.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, bytetext
from tillroll.llm.incidence import Incidence
from tillroll.llm.worker import kept
from tillroll.session import stored

#: Texts that are aligned together; an alignment takes over a hundred times their size.
BLOCK_BYTES = 1 << 18

#: Shared-group links are made for so many entries at a time.
LINK_BLOCK = 1 << 18

#: Longer texts are encoded in pieces; no token spans the place between a visible character and a blank.
PIECE_CHARS = 1 << 16
_PIECE_END = re.compile(r"\S(?=[ \n\t])")


def _byte_characters() -> dict[str, int]:
    """The visible character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@dataclass(frozen=True)
class Tokenizers:
    """The files of a byte-level BPE (JSON) and of a SentencePiece model, as bytes.

    They are read on the driver and travel to the workers, which need no copy.
    """

    byte_level: bytes
    pieces: bytes

    @classmethod
    def load(cls, byte_level_path: str, pieces_path: str) -> Tokenizers:
        with open(byte_level_path, "rb") as a, open(pieces_path, "rb") as b:
            return cls(a.read(), b.read())

    def encoders(self) -> Encoders:
        key = hashlib.sha256(self.byte_level + self.pieces).digest()
        return kept(("alignment encoders", key), lambda: Encoders(self))


class Encoders:
    """Both tokenizers, ready to encode, with the bytes of every token."""

    def __init__(self, files: Tokenizers) -> None:
        import sentencepiece
        import tiktoken

        model, byte_of = json.loads(files.byte_level), _byte_characters()
        special = {t["content"] for t in model["added_tokens"] if t["special"]}
        vocabulary = {token: rank for token, rank in model["model"]["vocab"].items() if token not in special}
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the token ids of the byte-level vocabulary do not follow its merges")
        ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in vocabulary.items()}
        self.a = tiktoken.Encoding("alignment", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(token) for token in ranks]

        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(len(self.b))]
        self.b_sizes = np.array([len(token) for token in self.b_bytes])

        # Decimal ids with the mark that follows them.
        self.size = max(len(self.a_sizes), len(self.b_sizes))
        self.decimal = np.array([f"{i}{mark}" for mark in ",|;" for i in range(self.size)], object)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and ``text`` by both; none where the pieces do not restore the text."""
        b = self.b.encode(text, num_threads=1) if text else []
        if not text or b"".join(map(self.b_bytes.__getitem__, b)) != b" " + text.encode():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        spaced, cuts = " " + text, [0]
        while found := _PIECE_END.search(spaced, cuts[-1] + PIECE_CHARS):
            cuts.append(found.end())
        parts = [self.a.encode_to_numpy(spaced[i:j], disallowed_special=()) for i, j in zip(cuts, [*cuts[1:], len(spaced)])]
        return np.concatenate(parts).astype(np.int64), np.array(b, np.int64)


class Alignment:
    """The tokens of some texts, one after the other, and their links."""

    def __init__(self, encoders: Encoders, texts: list[str]) -> None:
        self.encoders = encoders
        found = [encoders.encode(text) for text in texts]
        none = [np.zeros(0, np.int64)]
        self.a, self.b = (np.concatenate(none + [f[side] for f in found]) for side in (0, 1))
        #: Text i has the tokens [text_a[i], text_a[i + 1]) and [text_b[i], text_b[i + 1]).
        self.text_a, self.text_b = (np.cumsum([0] + [len(f[side]) for f in found]) for side in (0, 1))
        self.a_bytes = Incidence.of_runs(encoders.a_sizes[self.a])
        self.b_bytes = Incidence.of_runs(encoders.b_sizes[self.b])
        a_ends, b_ends = np.zeros((2, self.a_bytes.width + 1), bool)
        a_ends[self.a_bytes.starts], b_ends[self.b_bytes.starts] = True, True
        #: Groups by their tokens; tokens of both end together at a group's end.
        self.a_groups, self.b_groups = (
            Incidence.of_runs(np.diff(np.flatnonzero((a_ends & b_ends)[tokens.starts]))) for tokens in (self.a_bytes, self.b_bytes))

    def overlaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(token of a, token of b, common bytes) of all pairs with common bytes."""
        return self.a_bytes.times(self.b_bytes.transposed())

    def group_mates(self):
        """(token of a, token of b, 1) of all pairs in one group, in blocks."""
        by_token = self.a_groups.transposed()
        work = np.cumsum(np.diff(self.b_groups.starts)[by_token.columns])
        start = 0
        while start < len(by_token):
            done = work[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(work, done + LINK_BLOCK, side="right")))
            rows, columns, values = by_token.rows(start, end).times(self.b_groups)
            yield rows + start, columns, values
            start = end

    def texts_of(self, a_tokens: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_a, a_tokens, side="right") - 1

    def group_links(self) -> np.ndarray:
        """Number of :meth:`group_mates` in each text."""
        counts = np.zeros(len(self.text_a) - 1, np.int64)
        for a, _, _ in self.group_mates():
            counts += np.bincount(self.texts_of(a), minlength=len(counts))
        return counts

    def group_digests(self) -> list[str]:
        """SHA-256 of each text's groups as ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
        size, table = self.encoders.size, self.encoders.decimal
        a_last, b_last = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        a_last[self.a_groups.starts[1:] - 1], b_last[self.b_groups.starts[1:] - 1] = size, 2 * size
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[self.a_groups.columns + np.repeat(self.b_groups.starts[:-1], np.diff(self.a_groups.starts))] = self.a + a_last
        order[self.b_groups.columns + np.repeat(self.a_groups.starts[1:], np.diff(self.b_groups.starts))] = self.b + b_last
        bounds = (self.text_a + self.text_b).tolist()
        return [hashlib.sha256("".join(table[order[i:j]].tolist())[:-1].encode()).hexdigest() if j > i else ""
                for i, j in zip(bounds[:-1], bounds[1:])]


def _alignments(batches, tokenizers: Tokenizers):
    """(ids of the rows, alignment of their texts) for blocks of the rows."""
    encoders = tokenizers.encoders()
    for batch in batches:
        for row, end, _, _ in bytetext.text_slices(bytetext.binary_column(batch, "_text"), BLOCK_BYTES):
            part = batch.slice(row, end - row)
            yield part.column(0), Alignment(encoders, [text or "" for text in part.column(1).to_pylist()])


def token_links(docs: DataFrame, tokenizers: Tokenizers, same_group: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per link: the text's id, both tokens' ids and positions, and their common bytes.

    With ``same_group``, tokens are linked when they share a group, and the
    common bytes are null.  Texts that are null or empty, or that the pieces do
    not restore, have no tokens; repeated rows are aligned each for itself.
    """
    kind = dict(docs.dtypes)[id_col]

    def run(batches):
        for ids, aligned in _alignments(batches, tokenizers):
            for a, b, common in aligned.group_mates() if same_group else [aligned.overlaps()]:
                text = aligned.texts_of(a)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(text)), pa.array(a - aligned.text_a[text]), pa.array(b - aligned.text_b[text]), pa.array(aligned.a[a]), pa.array(aligned.b[b]),
                     pa.nulls(len(a), pa.int64()) if same_group else pa.array(common)], names=["_id", "a_position", "b_position", "a_token", "b_token", "common_bytes"])

    return docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInArrow(
        run, f"_id {kind}, a_position bigint, b_position bigint, a_token bigint, b_token bigint, common_bytes bigint").withColumnRenamed("_id", id_col)


def _packed(values: np.ndarray) -> pa.Array:
    return pa.array([values.astype("<u4").tobytes()], pa.binary())


def _list(values) -> pa.Array:
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _text_links(aligned: Alignment) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of links of each text and of its pairs of token ids; then these pairs, text by text, and how often each is linked."""
    a, b, _ = aligned.overlaps()
    text, texts = aligned.texts_of(a), len(aligned.text_a) - 1
    pairs, which = np.unique(aligned.a[a] << 32 | aligned.b[b], return_inverse=True)
    linked, times = np.unique(text * len(pairs) + which, return_counts=True)
    of_text = np.searchsorted(linked, np.arange(texts + 1) * len(pairs))
    return np.bincount(text, minlength=texts), np.diff(of_text), pairs[linked % max(len(pairs), 1)], times


def _slices(texts: DataFrame, tokenizers: Tokenizers, kind: str) -> DataFrame:
    """One row per slice of texts: figures per text, and which pairs of token ids each links how often."""
    def run(batches):
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for row, end, _, _ in bytetext.text_slices(bytetext.binary_column(batch, "_text")):
                part, figures, digests, links = batch.slice(row, end - row), [], [], []
                for _, aligned in _alignments([part], tokenizers):
                    n_links, n_pairs, *found = _text_links(aligned)
                    groups = np.searchsorted(aligned.a_groups.starts, aligned.text_a)
                    figures.append([np.diff(aligned.text_a), np.diff(aligned.text_b), np.diff(groups), n_links, aligned.group_links(), n_pairs])
                    digests += aligned.group_digests()
                    links.append(found)
                *figures, n_pairs = np.concatenate(figures, axis=1)
                linked, times = map(np.concatenate, zip(*links))
                pairs, linked, in_texts = np.unique(linked, return_inverse=True, return_counts=True)
                number += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), _list(part.column(0)), *map(_list, figures), _list(pa.array(digests, pa.string())), _list(pairs),
                     _list(in_texts), _packed(np.append(0, np.cumsum(n_pairs))), _packed(linked), _packed(times)],
                    names=["slice", "ids", *FIGURES, "groups_sha256", "pairs", "pair_texts", "of_text", "linked", "times"])

    longs = ", ".join(f"{name} array<bigint>" for name in FIGURES)
    return texts.mapInArrow(run, f"slice bigint, ids array<{kind}>, {longs}, groups_sha256 array<string>, pairs array<bigint>, "
                                 "pair_texts array<bigint>, of_text binary, linked binary, times binary")


FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]


def describe_alignment(docs: DataFrame, tokenizers: Tokenizers, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: how its tokens align, and how usual its links are.

    A pair of token ids counts the rows of ``docs`` that link it.  ``n_best`` is
    the number of links whose count is the highest of their first id, ties
    included, and ``count_sum`` adds up the counts of all links.  Texts without
    tokens (null, empty, or not restored by the pieces) have zeros and an empty
    ``groups_sha256``.
    """
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    slices = stored(_slices(texts, tokenizers, kind), "alignment-slices")
    counts = (slices.select(F.explode(F.arrays_zip("pairs", "pair_texts")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
              .agg(F.sum("p.pair_texts").alias("count")))
    counts = stored(counts, "alignment-pairs")
    # One row per id of the first vocabulary at most.
    best = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("best"))
    counts = counts.join(F.broadcast(best), F.shiftright("pair", 32) == F.col("a")).select("pair", "count", (F.col("count") == F.col("best")).alias("is_best"))
    looked_up = (slices.select("slice", F.posexplode("pairs").alias("at", "pair")).join(counts, "pair")
                 .groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("at", "count", "is_best"))).alias("found"))
                 .select("slice", F.col("found.count").alias("counts"), F.col("found.is_best").alias("is_best")))

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(i)[row] for i, name in enumerate(batch.schema.names)}
                of_text, linked, times = (np.frombuffer(one[name].as_py(), "<u4").astype(np.int64) for name in ("of_text", "linked", "times"))
                counts, is_best = (np.zeros(0, np.int64) if one[name].values is None else one[name].values.to_numpy(zero_copy_only=False).astype(np.int64)
                                   for name in ("counts", "is_best"))
                sums = [np.diff(np.concatenate(([0], np.cumsum(times * values[linked])))[of_text]) for values in (is_best, counts)]
                yield pa.RecordBatch.from_arrays([one["ids"].values, *(one[name].values for name in FIGURES), *map(pa.array, sums), one["groups_sha256"].values],
                                                 names=["_id", *FIGURES, "n_best", "count_sum", "groups_sha256"])

    longs = ", ".join(f"{name} bigint" for name in [*FIGURES, "n_best", "count_sum"])
    return (slices.drop("pairs", "pair_texts").join(looked_up, "slice", "left")
            .mapInArrow(run, f"_id {kind}, {longs}, groups_sha256 string").withColumnRenamed("_id", id_col))


def default_tokenizers(folder: str | None = None) -> Tokenizers:
    """``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``folder``, by default TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Tokenizers.load(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
