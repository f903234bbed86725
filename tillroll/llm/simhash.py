"""Near-duplicate documents by SimHash, searched with a vantage-point tree.

Every document gets a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in few bits are linked, and linked documents form groups.

The distinct fingerprints are divided among shards by a vantage-point tree:
each inner node splits by Hamming distance to its vantage fingerprint.  By the
triangle inequality only fingerprints close to a border can have neighbours
beyond it; those also visit the shards across the border, so no pair is lost.
The tree is fitted on a bounded sample and has one node per shard; every
fingerprint is indexed and searched.  A shard reports one link per member of a
group, never all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import bytetext
from tillroll.llm.components import connected_components
from tillroll.llm.tables import row_keys
from tillroll.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 2

#: Fingerprints aimed at in one shard, and the most that the tree is fitted on.
SHARD_FINGERPRINTS = 8192
TREE_SAMPLE = 1 << 17


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in more than half of the shingles' XXH64 (seed 42).

    Words are split at ASCII white space after lower-casing A-Z; fewer words
    than a shingle make one shingle; a text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[:len(words) - last].tolist(), ends[last:].tolist())], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The keys of every row, its id and its fingerprint as a signed long."""
    def run(batches):
        for batch in batches:
            column = bytetext.binary_column(batch, "_text")
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in column), np.uint64, len(column))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found.view(np.int64))], names=["_key_id", "_key_text", "_id", "fingerprint"])

    return docs.select(*row_keys(id_col, text_col), F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text")).mapInArrow(
        run, "_key_id bigint, _key_text bigint, _id bigint, fingerprint bigint")


@dataclass
class Node:
    """A split at ``radius`` around ``vantage``, or a shard."""

    shard: int = -1
    vantage: np.uint64 = np.uint64(0)
    radius: int = 0
    near: Node | None = None
    far: Node | None = None


def fit_tree(sample: np.ndarray, shard_size: float, max_bits: int, shards: list[int] | None = None) -> Node:
    """Split the sample until a shard holds about ``shard_size`` of it.

    Of several vantage fingerprints and radii, each split takes the one with
    the fewest fingerprints near its border among those that leave at least a
    quarter of the rows on either side.
    """
    shards = shards if shards is not None else [0]
    best = None
    if len(sample) > shard_size:
        for vantage in sample[np.linspace(0, len(sample) - 1, 12).astype(int)]:
            upto = np.cumsum(np.bincount(np.bitwise_count(sample ^ vantage), minlength=65 + max_bits)) / len(sample)
            for radius in np.flatnonzero((upto >= 0.25) & (upto <= 0.75)):
                border = upto[min(radius + max_bits, 64)] - (upto[radius - max_bits] if radius >= max_bits else 0)
                if best is None or border < best[0]:
                    best = border, vantage, int(radius)
    if best is None:
        shards[0] += 1
        return Node(shard=shards[0] - 1)
    _, vantage, radius = best
    near = np.bitwise_count(sample ^ vantage) <= radius
    return Node(-1, vantage, radius, fit_tree(sample[near], shard_size, max_bits, shards), fit_tree(sample[~near], shard_size, max_bits, shards))


def route(node: Node, values: np.ndarray, home: np.ndarray, max_bits: int):
    """(shard, values, home) triples: each value once at home, and wherever it may have neighbours."""
    if not len(values):
        return
    if node.shard >= 0:
        yield node.shard, values, home
        return
    distance = np.bitwise_count(values ^ node.vantage).astype(np.int16)
    near = distance <= node.radius
    # A pair parted by this border is found by its farther member, which visits the near side.
    visits = np.where(home, ~near & (distance <= node.radius + max_bits), distance <= node.radius + max_bits)
    take = visits | (home & near)
    yield from route(node.near, values[take], (home & near)[take], max_bits)
    take = np.where(home, ~near, distance > node.radius - max_bits)
    yield from route(node.far, values[take], home[take], max_bits)


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    at = parent[at]
    while (parent[at] != at).any():
        at = parent[at]
    return at


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a, b = _roots(parent, a), _roots(parent, b)
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def link_shard(values: np.ndarray, home: np.ndarray, max_bits: int, block: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every group of the shard, as (member, first member).

    Members are ordered by distance to one vantage fingerprint, so a value is
    only compared with those whose distance differs by at most ``max_bits``.
    """
    values = np.concatenate((values[home], values[~home]))
    n_home = int(home.sum())
    parent = np.arange(len(values))
    if n_home:
        distance = np.bitwise_count(values ^ values[0]).astype(np.int64)
        members, asking = np.argsort(distance[:n_home], kind="stable"), np.argsort(distance, kind="stable")
        sorted_members, sorted_distance = values[members], distance[members]
        for i in range(0, len(values), block):
            ask = asking[i:i + block]
            lo = np.searchsorted(sorted_distance, distance[ask[0]] - max_bits)
            hi = np.searchsorted(sorted_distance, distance[ask[-1]] + max_bits, side="right")
            a, b = np.nonzero(np.bitwise_count(values[ask][:, None] ^ sorted_members[None, lo:hi]) <= max_bits)
            a, b = ask[a], members[lo + b]
            _unite(parent, a[a != b], b[a != b])
    root = _roots(parent, np.arange(len(values)))
    linked = root != np.arange(len(values))
    return values[linked], values[root[linked]]


def similar_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all within ``max_bits`` bits."""
    count = distinct.count()
    every = -(-count // TREE_SAMPLE) or 1
    sample = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(every)) == 0).select("fingerprint").limit(4 * TREE_SAMPLE).toArrow()["fingerprint"]
    sample = np.sort(sample.to_numpy().view(np.uint64))
    tree = fit_tree(sample, SHARD_FINGERPRINTS / every, max_bits)

    def deal(batches):
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for shard, found, home in route(tree, values, np.ones(len(values), bool), max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), shard)), pa.array(found.view(np.int64)), pa.array(home)], names=["shard", "fingerprint", "home"])

    def link(shard: pa.Table) -> pa.Table:
        a, b = link_shard(shard["fingerprint"].to_numpy().view(np.uint64), shard["home"].to_numpy(), max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (distinct.select("fingerprint").mapInArrow(deal, "shard bigint, fingerprint bigint, home boolean")
            .groupBy("shard").applyInArrow(link, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document row: keys, id, ``fingerprint``, ``group_fingerprint``, ``component_id``.

    ``component_id`` is the smallest id in the group, null only where all its
    ids are null.  Texts without words share fingerprint 0 and are linked like
    any other; repeated rows are members like any other.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("_id").alias("least_id")), "distinct-fingerprints")
    roots = connected_components(similar_fingerprints(distinct, max_bits))
    members = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    component = members.join(groups, "root").select("fingerprint", F.col("root").alias("group_fingerprint"), "component_id")
    return rows.join(component, "fingerprint").select(
        "_key_id", "_key_text", F.col("_id").alias(id_col), "fingerprint", "group_fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows without an id stay only where no member of the group has one.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    first = (groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).groupBy("group_fingerprint")
             .agg(F.min(F.struct("_key_id", "_key_text")).alias("key")).select("key.*"))
    keyed = docs.select("*", *row_keys(id_col, text_col))
    return keyed.join(first, ["_key_id", "_key_text"], "left_semi").dropDuplicates(["_key_id", "_key_text"]).select(docs.columns)
