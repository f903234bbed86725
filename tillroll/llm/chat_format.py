"""Conversations as token sequences with a loss mask.

Turns are marked by reserved token ids, which no text can produce:

    user        [INST] text [/INST]
    assistant   <s> text </s>
    any other   <s> role [INST] text [/INST] </s>

Each segment is encoded for itself and the reserved ids are put between them.
Control strings inside a text get a backslash after their first character (and
one more if they had some), so also the sequence written out as text can only
be read one way; reading takes it out again.

The loss mask covers the assistants' texts and the ``</s>`` that ends them.  It
is the running sum of +1 where such a span starts and -1 behind its end.
"""

from __future__ import annotations

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import Vocabulary, encode_text, encoder

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
BOS, EOS, OPEN, CLOSE = range(4)

_PLAIN = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def segments(role: str, text: str) -> list[str | int]:
    """The turn as escaped texts and numbers of control strings."""
    text = escape(text)
    if role == "user":
        return [OPEN, text, CLOSE]
    if role == "assistant":
        return [BOS, text, EOS]
    return [BOS, escape(role), OPEN, text, CLOSE, EOS]


def _first_reserved(vocabulary: Vocabulary) -> int:
    return encoder(vocabulary).max_token_value + 1


def format_chats(turns: DataFrame, vocabulary: Vocabulary, conversation_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, the packed ``ids`` and ``loss_mask``, a byte per id.

    Turns stand by their number (null first), equal ones by their tokens; a
    repeated row is a turn of its own.  Null roles and texts are empty.  Texts
    are encoded before they meet, so a long conversation is spread out until
    its tokens are joined.
    """
    def tokens(batches):
        first = _first_reserved(vocabulary)
        for batch in batches:
            ids, masks = [], []
            for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                parts = [np.array([first + s], "<u4").tobytes() if isinstance(s, int) else encode_text(vocabulary, s) for s in segments(role, text)]
                ends = list(accumulate(len(p) // 4 for p in parts))
                ids.append(b"".join(parts))
                masks.append([ends[0], ends[-1]] if role == "assistant" else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(ids, pa.binary()), pa.array(masks, pa.list_(pa.int32()))], names=["_conversation", "turn", "ids", "span"])

    def join(batches):
        for batch in batches:
            ids, masks = [], []
            for turns_found in batch.column(1):
                parts = turns_found.as_py()
                starts = [0, *accumulate(len(p["ids"]) // 4 for p in parts)]
                change = np.zeros(starts[-1] + 1, np.int8)
                for start, part in zip(starts, parts):
                    if part["span"]:
                        change[start + part["span"][0]] += 1
                        change[start + part["span"][1]] -= 1
                ids.append(b"".join(p["ids"] for p in parts))
                masks.append(np.cumsum(change[:-1], dtype=np.int8).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(masks, pa.binary())], names=["_conversation", "ids", "loss_mask"])

    kind = dict(turns.dtypes)[conversation_col]
    rows = turns.select(F.col(conversation_col).alias("_conversation"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    return (rows.mapInArrow(tokens, f"_conversation {kind}, turn bigint, ids binary, span array<int>")
            .groupBy("_conversation").agg(F.sort_array(F.collect_list(F.struct("turn", "ids", "span"))).alias("turns"))
            .mapInArrow(join, f"_conversation {kind}, ids binary, loss_mask binary").withColumnRenamed("_conversation", conversation_col))


def read_chat(vocabulary: Vocabulary, ids: bytes, loss_mask: bytes) -> tuple[list[tuple[str, str]], list[str], str]:
    """The turns as (role, text), the texts under the mask, and the sequence as text."""
    first, decoder = _first_reserved(vocabulary), encoder(vocabulary)
    tokens, mask = np.frombuffer(ids, "<u4"), np.frombuffer(loss_mask, np.int8)
    parts: list[str | int] = []
    learned: list[str] = []
    marks = np.flatnonzero(tokens >= first).tolist()
    for at, end in zip(marks, [*marks[1:], len(tokens)]):
        parts.append(int(tokens[at]) - first)
        if end > at + 1 or parts[-1] in (BOS, OPEN):
            parts.append(decoder.decode_bytes(tokens[at + 1:end].tolist()).decode())
            if end < len(tokens) and mask[end] and tokens[end] == first + EOS:
                learned.append(unescape(decoder.decode_bytes(tokens[at + 1:end][mask[at + 1:end] > 0].tolist()).decode()))
    turns, i = [], 0
    while i < len(parts):
        if parts[i] == OPEN:
            turns.append(("user", unescape(parts[i + 1])))
            i += 3
        elif parts[i + 2] == EOS:
            turns.append(("assistant", unescape(parts[i + 1])))
            i += 3
        else:
            turns.append((unescape(parts[i + 1]), unescape(parts[i + 3])))
            i += 6
    return turns, learned, "".join(CONTROLS[p] if isinstance(p, int) else p for p in parts)


def describe_chats(formatted: DataFrame, vocabulary: Vocabulary, conversation_col: str = "conv_id") -> DataFrame:
    """Counts and digests of what can be read back from formatted conversations."""
    from hashlib import sha256

    def run(batches):
        for batch in batches:
            out = []
            for ids, mask in zip(batch.column(1), batch.column(2)):
                turns, learned, text = read_chat(vocabulary, ids.as_py(), mask.as_py())
                learned = "".join(learned)
                out.append((len(turns), sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest(),
                            len(learned), sha256(learned.encode()).hexdigest(), len(text)))
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(c), k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())))],
                                             names=[conversation_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = dict(formatted.dtypes)[conversation_col]
    return formatted.select(conversation_col, "ids", "loss_mask").mapInArrow(
        run, f"`{conversation_col}` {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
