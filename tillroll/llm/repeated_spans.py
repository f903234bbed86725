"""Remove long byte passages that occur earlier in the corpus.

A byte goes if it lies in a ``span_bytes``-long string that also starts
earlier: in a document with a smaller id, or earlier in the same document.

Strings are found by bucket-pointer refinement: positions are sorted into the
buckets of their first quarter string.  Each bucket is then sorted on the buckets
of the positions one length on, which splits it into the buckets of strings twice
as long; the next round reads these finer buckets.  Positions alone in their bucket
drop out.

To sort only what can repeat, neighbouring strings are gathered into runs that
share their smallest quarter bucket.  Equal strings share that bucket, so:

1. its places in the corpus are counted, and buckets with one place drop out;
2. the text of the other runs is dealt out by bucket, after each task has
   settled repeats among its own runs, and is refined and sorted there;
3. the repeated ranges return to their documents.

A bucket with very many different runs, such as the edge of a passage that many
documents quote, would burden one task.  Its runs are dealt out string by string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import bytetext
from tillroll.llm.tables import KeyFilter, row_keys
from tillroll.session import stored

SPAN_BYTES = 100

#: Bytes of runs that a task refines at a time; more only if one bucket holds more.
REFINE_BYTES = 2 << 20

#: A bucket with more different runs is dealt out string by string; so is one
#: with more than a partition's fair share.
LARGE_BUCKET = 16384

#: Rows of text that a task puts together at a time.
ROWS_AT_ONCE = 1 << 15


def _least_buckets(hashes: bytetext.SpanHashes, offsets: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The quarter buckets, and the smallest one of the string at each start (0: no whole string)."""
    buckets = hashes.grams(span // 4) | np.uint64(1)
    least = bytetext.sliding_min(buckets, span - span // 4 + 1).copy()
    inside = np.zeros(len(least) + 1, np.int64)
    has = np.diff(offsets) >= span
    np.add.at(inside, offsets[:-1][has], 1)
    np.add.at(inside, offsets[1:][has] - span + 1, -1)
    least[np.cumsum(inside[:-1]) == 0] = 0
    return buckets, least


def _runs(least: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest bucket, first and last start of each run; runs stay in one text."""
    begins = np.ones(len(least), bool)
    begins[1:] = least[1:] != least[:-1]
    begins[offsets[offsets < len(least)]] = True
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(least)) - 1
    keep = least[first] > 0
    return least[first[keep]], first[keep], last[keep]


def _later_copies(content: np.ndarray, ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which rows have the content of a row that is earlier by id, then by start."""
    order = np.lexsort((start, ids, content))
    leads = np.ones(len(order), bool)
    leads[1:] = content[order[1:]] != content[order[:-1]]
    leader = order[np.maximum.accumulate(np.where(leads, np.arange(len(order)), 0))]
    later = np.zeros(len(order), bool)
    later[order] = (ids[order] != ids[leader]) | (start[order] != start[leader])
    return later


def _joined(repeated: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last of neighbouring repeated starts of one run."""
    joined = np.zeros(len(run) + 1, bool)
    joined[1:-1] = (run[1:] == run[:-1]) & repeated[1:] & repeated[:-1]
    return np.flatnonzero(repeated & ~joined[:-1]), np.flatnonzero(repeated & ~joined[1:])


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _count_places(batches, span: int):
    """How often each bucket is the smallest of some string: by place in the text, and by different runs."""
    width = span - span // 4 + 1
    for batch in batches:
        for _, _, data, offsets in bytetext.text_slices(bytetext.binary_column(batch, "_text")):
            hashes = bytetext.SpanHashes(data)
            buckets, least = _least_buckets(hashes, offsets, span)
            # A place counts if the largest minimum of the strings around it is its own bucket.
            padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
            found = buckets[~bytetext.sliding_min(~padded, width)[:len(buckets)] == buckets] if len(least) else least
            found, places = np.unique(found, return_counts=True)
            bucket, first, last = _runs(least, offsets)
            _, one_of_each = np.unique(hashes.of(first, last + span), return_index=True)
            runs = np.bincount(np.searchsorted(found, bucket[one_of_each]), minlength=len(found))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(places.astype(np.int64)), pa.array(runs.astype(np.int64))],
                                             names=["bucket", "places", "runs"])


_RANGE = "_key_id bigint, _key_text bigint, start bigint, stop bigint"


def _find_runs(batches, span: int, keep: KeyFilter, large: KeyFilter):
    """Runs whose bucket may repeat, with their text; without text: settled here as a repeat.

    Of large buckets each string is a run of its own, in the bucket of the whole string.
    """
    for batch in batches:
        key_id, key_text = (batch.column(i).to_numpy() for i in (0, 1))
        for row, end, data, offsets in bytetext.text_slices(bytetext.binary_column(batch, "_text")):
            hashes = bytetext.SpanHashes(data)
            bucket, first, last = _runs(_least_buckets(hashes, offsets, span)[1], offsets)
            maybe = keep.maybe(bucket)
            bucket, first, stop = bucket[maybe], first[maybe], last[maybe] + span
            text = np.searchsorted(offsets, first, side="right") - 1
            content = hashes.of(first, stop)
            settled = _later_copies(content, key_id[row + text], first - offsets[text])

            split = large.maybe(bucket) & ~settled
            strings = np.where(split, stop - first - span + 1, 0)
            run = np.repeat(np.arange(len(first)), strings)
            string = first[run] + _within(strings)
            whole = hashes.of(string, string + span)
            repeated = _later_copies(whole, key_id[row + text[run]], string - offsets[text[run]])
            begins, ends = _joined(repeated, run)

            bucket = np.concatenate((np.where(settled, content, bucket)[~split], whole[~repeated], whole[begins]))
            first, stop = (np.concatenate(x) for x in ((first[~split], string[~repeated], string[begins]),
                                                       (stop[~split], string[~repeated] + span, string[ends] + span)))
            text = np.concatenate((text[~split], text[run[~repeated]], text[run[begins]]))
            bare = np.concatenate((settled[~split], np.zeros(len(string) - repeated.sum(), bool), np.ones(len(begins), bool)))
            for at in range(0, len(first), ROWS_AT_ONCE):
                part = slice(at, at + ROWS_AT_ONCE)
                begin, close, of = first[part], stop[part], text[part]
                pieces = bytetext.spans_as_binary(data, begin, np.where(bare[part], begin, close))
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket[part].view(np.int64)), pa.array(key_id[row + of]), pa.array(key_text[row + of]),
                    pa.array(begin - offsets[of]), pa.array(close - offsets[of]), pieces.cast(pa.binary())],
                    names=["bucket", "_key_id", "_key_text", "start", "stop", "piece"])


def _split_buckets(pointer: np.ndarray, members: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Sort the members of each bucket on ``key`` and give each part its own pointer.

    A pointer is the place of the bucket's first member in the order of all
    positions, so the parts of a bucket number on from it.  Returns the members
    that still share their bucket.
    """
    key = pointer[members] << 32 | key
    order = np.argsort(key)
    members, key = members[order], key[order]
    place, old, new = np.arange(len(key)), np.ones(len(key), bool), np.ones(len(key) + 1, bool)
    old[1:] = key[1:] >> 32 != key[:-1] >> 32
    new[1:-1] = key[1:] != key[:-1]
    pointer[members] += np.maximum.accumulate(np.where(new[:-1], place, 0)) - np.maximum.accumulate(np.where(old, place, 0))
    return members[~(new[:-1] & new[1:])]


def _string_buckets(data: np.ndarray, room: np.ndarray, span: int) -> np.ndarray:
    """A pointer per position, the same for equal strings of ``span`` bytes.

    ``room`` is the number of bytes from each position to the end of its run.
    """
    length = span // 4
    grams = bytetext.SpanHashes(data).grams(length)
    members = np.flatnonzero(room >= length)
    members = members[np.argsort(grams[members])]
    begins = np.ones(len(members) + 1, bool)
    begins[1:-1] = grams[members[1:]] != grams[members[:-1]]
    pointer = np.zeros(len(data), np.int64)
    pointer[members] = np.maximum.accumulate(np.where(begins[:-1], np.arange(len(members)), 0))
    members = members[~(begins[:-1] & begins[1:])]
    while length < span:
        members = members[room[members] >= 2 * length]
        members = _split_buckets(pointer, members, pointer[members + length])
        length *= 2
    return pointer


def _repeats(table: pa.Table, span: int) -> pa.RecordBatch:
    """Ranges of the runs in ``table`` that whole strings of earlier runs cover."""
    ids, keys, start, stop = (table[c].to_numpy() for c in ("_key_id", "_key_text", "start", "stop"))
    pieces = table["piece"].combine_chunks().cast(pa.large_binary())
    (_, _, data, offsets), = bytetext.text_slices(pieces, limit=1 << 62)
    size = np.diff(offsets)
    settled = np.flatnonzero(size == 0)
    bucket = _string_buckets(data, np.repeat(offsets[1:], size) - np.arange(len(data)), span)
    order = np.lexsort((start, ids))
    strings = np.maximum(size[order] - span + 1, 0)
    run, within = np.repeat(order, strings), _within(strings)
    bucket, position = bucket[offsets[run] + within], start[run] + within
    # Written backwards, so that the earliest string of a bucket stays.
    earliest = np.zeros(len(data), np.int64)
    earliest[bucket[::-1]] = np.arange(len(run))[::-1]
    leader = earliest[bucket]
    begins, ends = _joined((ids[run] != ids[run[leader]]) | (position != position[leader]), run)
    of = run[begins]
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate((ids[settled], ids[of]))), pa.array(np.concatenate((keys[settled], keys[of]))),
        pa.array(np.concatenate((start[settled], position[begins]))), pa.array(np.concatenate((stop[settled], position[ends] + span)))],
        names=["_key_id", "_key_text", "start", "stop"])


def _refine(batches, span: int):
    """Refine the sorted runs of a partition, whole buckets at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= REFINE_BYTES:
            table = pa.Table.from_batches(held)
            buckets = table["bucket"].to_numpy()
            cut = int(np.searchsorted(buckets, buckets[-1]))
            if cut:
                yield _repeats(table.slice(0, cut), span)
                rest = table.slice(cut).combine_chunks()
                held, size = rest.to_batches(), rest.nbytes
    if held:
        yield _repeats(pa.Table.from_batches(held), span)


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span_bytes: int = SPAN_BYTES) -> DataFrame:
    """Row keys with the byte ranges [start, stop) to remove; ranges may overlap."""
    if span_bytes % 4:
        raise ValueError("span_bytes must be a multiple of 4")
    keyed = docs.select(*row_keys(id_col, text_col), F.col(text_col).alias("_text"))
    repeated = stored(
        keyed.mapInArrow(lambda b: _count_places(b, span_bytes), "bucket bigint, places bigint, runs bigint")
        .groupBy("bucket").agg(F.sum("places").alias("places"), F.sum("runs").alias("runs"))
        .where("places > 1").select("bucket", "runs"), "repeated-buckets")
    fair_share = (repeated.agg(F.sum("runs")).first()[0] or 0) // int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keep = KeyFilter.of(repeated, "bucket")
    large = KeyFilter.of(repeated.where(F.col("runs") > max(1, min(fair_share, LARGE_BUCKET))), "bucket")
    runs = keyed.mapInArrow(lambda b: _find_runs(b, span_bytes, keep, large), f"bucket bigint, {_RANGE}, piece binary")
    return (runs.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(lambda b: _refine(b, span_bytes), _RANGE))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span_bytes: int = SPAN_BYTES,
                   whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Lengths are of the UTF-8 text; null counts as empty.  Texts shorter than
    ``span_bytes`` never change.  Rows with the same id are one document: of
    equal starts neither is earlier.  A null id counts as -1.
    ``whole_characters`` also drops the bytes of characters that a cut has split.
    """
    ranges = (repeated_ranges(docs, id_col, text_col, span_bytes).groupBy("_key_id", "_key_text")
              .agg(F.collect_list(F.struct("start", "stop")).alias("_ranges")))
    columns = docs.columns
    keyed = docs.select(F.struct("*").alias("_row"), *row_keys(id_col, text_col)).join(ranges, ["_key_id", "_key_text"], "left")

    def cut(batches):
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, found in zip(bytetext.binary_column(batch, "_text"), batch.column(batch.schema.get_field_index("_ranges"))):
                text, out, upto, n = text.as_py(), [], 0, 0
                if found.is_valid:
                    at = found.values.flatten()
                    at = np.stack([x.to_numpy() for x in at], axis=1)
                    for start, stop in at[np.lexsort((at[:, 1], at[:, 0]))].tolist():
                        n += start > upto or n == 0
                        out.append(text[upto:start])
                        upto = max(upto, stop)
                out.append(text[upto:])
                kept.append(b"".join(out))
                if whole_characters and n:
                    kept[-1] = kept[-1].decode("utf-8", "ignore").encode()
                removed.append(len(text) - len(kept[-1]))
                spans.append(n)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                                             names=["_row", "kept", "n_removed", "n_spans"])

    row_type = keyed.schema["_row"].dataType.simpleString()
    out = keyed.select("_row", F.col(f"_row.{text_col}").alias("_text"), "_ranges").mapInArrow(
        cut, f"_row {row_type}, kept binary, n_removed bigint, n_spans bigint")
    clash = {"kept", "n_bytes", "n_removed", "n_spans"}
    return out.select(*[F.col("_row")[c].alias(c) for c in columns if c not in clash], "kept",
                      (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans")


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span_bytes: int = SPAN_BYTES) -> DataFrame:
    """``docs`` with repeated passages cut from the text and all else as it was.

    Bytes of a character that a cut has split are dropped with it.  A null text stays null.
    """
    renamed = docs.toDF(*(f"_{i}" for i in range(len(docs.columns))))
    id_at, text_at = (f"_{docs.columns.index(c)}" for c in (id_col, text_col))
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col(text_at))
    return (remove_repeats(renamed, id_at, text_at, span_bytes, whole_characters=True)
            .withColumn(text_at, text).select(renamed.columns).toDF(*docs.columns))
