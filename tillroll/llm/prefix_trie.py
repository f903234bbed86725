"""The trie of all beginnings that conversations share.

Conversations that start with the same turns need those turns encoded or
computed only once; the trie says where they part, and what sharing saves.

Each conversation is a path, one record per turn.  Paths are sorted across the
cluster, and in the order of depth, deepest first, union-find joins neighbours
by the number of turns they have in common: each join is a node where paths
part.  Only the first and the last path of a partition can share turns with
other partitions.  What hangs on these two is summed up per turn, and one task
merges the sums of all partitions along their borders; it reads two paths per
partition and the ids of conversations that lie on a border.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored

#: A turn in a path: 16 bytes that name its role and text, 4 that count its words.
TURN_BYTES = 20

PATHS_PER_PARTITION = 200_000
_IDS_PER_ROW = 2000
_ROWS_PER_BATCH = 10_000

_NO_ENDS = hashlib.sha256(b"").hexdigest()

_NODE = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                   ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])
_PLACE = pa.schema([("part", pa.int64()), ("side", pa.int64()), ("at", pa.int64())])
_SUMS = pa.struct([("side", pa.int64()), ("depth", pa.int64()), ("convs", pa.int64()), ("first", pa.int64()), ("children", pa.int64()),
                   ("leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string())])
_BORDER = pa.schema([("piece", pa.int64()), ("paths", pa.list_(pa.binary())), ("sums", pa.list_(_SUMS)), ("ids", pa.string())])


def conversation_paths(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id as ``conv_id`` and ``path``, a record per turn.

    Turns stand by their number, null first, equal ones by their record; a
    repeated row is a turn of its own.  Null roles and texts count as empty,
    and rows without a conversation id are left out.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    name = F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"))
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))), 8, "0")
    records = turns.where(F.col(conversation_col).isNotNull()).select(
        F.col(conversation_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), F.unhex(F.concat(name, words)).alias("record"))
    return records.groupBy("conv_id").agg(F.expr("listagg(record) WITHIN GROUP (ORDER BY turn, record)").alias("path"))


def _turns(path: bytes) -> int:
    return len(path) // TURN_BYTES


def _words(path: bytes, depth: int) -> int:
    """Words of the turn that leads to ``depth``."""
    return int.from_bytes(path[depth * TURN_BYTES - 4:depth * TURN_BYTES], "big")


def _common(a: bytes, b: bytes) -> int:
    """Number of turns that two paths share from the start."""
    low, high = 0, min(_turns(a), _turns(b))
    while low < high:
        middle = (low + high + 1) // 2
        start, end = low * TURN_BYTES, middle * TURN_BYTES
        low, high = (middle, high) if a[start:end] == b[start:end] else (low, middle - 1)
    return low


def join_neighbours(lengths: list[int], common: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Depth, parent (-1: none) and a path of every node where sorted, distinct paths end or part.

    Path i ends in node i and shares ``common[i]`` turns with path i - 1.
    """
    depth, parent, path_of = list(lengths), [-1] * len(lengths), list(range(len(lengths)))
    group, top = list(range(len(lengths))), list(range(len(lengths)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    # Of equally deep neighbours the left ones come first, so only the left side can already end at that depth.
    for i in sorted(range(1, len(lengths)), key=lambda i: (-common[i], i)):
        left, right = find(i - 1), find(i)
        node = top[left]
        if depth[node] > common[i]:
            parent[node] = len(depth)
            node = len(depth)
            depth.append(common[i])
            parent.append(-1)
            path_of.append(i)
        parent[top[right]] = node
        group[right], top[left] = left, node
    return depth, parent, path_of


def _batches(rows, schema: pa.Schema):
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _partition_forest(batches):
    """Finished nodes of a sorted partition, and the sums along its first and last path."""
    part = TaskContext.get().partitionId()
    paths, copies, first, ends, border_ids = [], [], [], [], {}
    rows = (row for batch in batches for row in zip(batch.column(1).to_pylist(), batch.column(0).to_pylist()))
    for path, same in groupby(rows, key=lambda row: row[0]):
        ids = [str(conv_id) for _, conv_id in same]
        border_ids = {0: border_ids.get(0, ids), 1: ids}
        paths.append(path)
        copies.append(len(ids))
        first.append(int(ids[0]))
        ends.append(hashlib.sha256(",".join(ids).encode()).hexdigest())
    if not paths:
        return
    ends[0] = ends[-1] = None
    depth, parent, path_of = join_neighbours([_turns(p) for p in paths], [0] + [_common(a, b) for a, b in zip(paths, paths[1:])])
    inner = len(depth) - len(paths)
    convs, first, ends = copies + [0] * inner, first + [None] * inner, ends + [None] * inner
    children, leaves, saved = [0] * len(depth), [0] * len(depth), [0] * len(depth)

    side_of = {}
    for side, node in ((0, 0), (1, len(paths) - 1)):
        while node >= 0 and node not in side_of:
            side_of[node] = side
            node = parent[node]
    for node in sorted(range(len(depth)), key=lambda i: -depth[i]):
        if node not in side_of:
            above = parent[node]
            leaves[node] = leaves[node] or 1
            convs[above] += convs[node]
            first[above] = first[node] if first[above] is None else min(first[above], first[node])
            children[above] += 1
            leaves[above] += leaves[node]
            words = sum(_words(paths[path_of[node]], d) for d in range(depth[above] + 1, depth[node] + 1))
            saved[above] += saved[node] + (convs[node] - 1) * words

    for node in range(len(depth)):
        if node in side_of:
            continue
        above, below, gain = parent[node], children[node], saved[node]
        for d in range(depth[node], depth[above], -1):
            gain += (convs[node] - 1) * _words(paths[path_of[node]], d)
            top = d == depth[above] + 1
            outside = top and above in side_of
            yield {"conv_id": first[node], "depth": d, "parent_conv_id": None if outside else first[above if top else node], "n_convs": convs[node], "n_children": below,
                   "n_leaves": leaves[node], "saved_tokens": gain, "ends_sha256": ends[node] if d == depth[node] and ends[node] else _NO_ENDS} | (
                       {"part": part, "side": side_of[above], "at": depth[above]} if outside else {})
            below = 1

    yield {"part": part, "piece": -1, "paths": [paths[0], paths[-1]],
           "sums": [{"side": side, "depth": depth[n], "convs": convs[n], "first": first[n], "children": children[n], "leaves": leaves[n], "saved": saved[n], "ends": ends[n]}
                    for n, side in side_of.items()]}
    piece = 0
    for side in (0, 1) if len(paths) > 1 else (0,):
        for start in range(0, len(border_ids[side]), _IDS_PER_ROW):
            yield {"part": part, "side": side, "piece": piece, "ids": ",".join(border_ids[side][start:start + _IDS_PER_ROW])}
            piece += 1


class _BorderNode:
    """One turn of a path at a partition's border, with the sums of all partitions that share it."""

    def __init__(self, parent: _BorderNode | None, words: int) -> None:
        self.parent, self.words = parent, words
        self.depth = parent.depth + 1 if parent else 0
        self.convs = self.children = self.leaves = self.saved = 0
        self.first: int | None = None
        self.ends: str | None = None
        self.ids = None

    def add(self, convs: int, first: int | None, children: int, leaves: int, saved: int) -> None:
        self.convs += convs
        self.children += children
        self.leaves += leaves
        self.saved += saved
        if first is not None:
            self.first = first if self.first is None else min(self.first, first)


def _merge_borders(batches):
    """Nodes on the borders of all partitions, and the smallest member at each place where finished nodes hang."""
    root = _BorderNode(None, 0)
    nodes, places = [root], []
    last, line, lines = b"", [root], []
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["paths"] is not None:
            lines = []
            for path in row["paths"]:
                line = line[:_common(last, path) + 1]
                for depth in range(len(line), _turns(path) + 1):
                    line.append(_BorderNode(line[-1], _words(path, depth)))
                    nodes.append(line[-1])
                last = path
                lines.append(line)
            for sums in row["sums"]:
                node = lines[sums["side"]][sums["depth"]]
                node.add(sums["convs"], sums["first"], sums["children"], sums["leaves"], sums["saved"])
                node.ends = sums["ends"] or node.ends
                if sums["children"]:
                    places.append((row["part"], sums["side"], sums["depth"], node))
        else:
            node = lines[row["side"]][-1]
            if node.ids is None:
                node.ids = hashlib.sha256(row["ids"].encode())
            else:
                node.ids.update(b"," + row["ids"].encode())
    if not lines:
        return
    for node in reversed(nodes):
        node.leaves = node.leaves or 1
        node.saved += (node.convs - 1) * node.words
        if node.parent:
            node.parent.add(node.convs, node.first, 1, node.leaves, node.saved)
    for node in nodes:
        yield {"conv_id": node.first, "depth": node.depth, "parent_conv_id": node.parent.first if node.parent else None, "n_convs": node.convs, "n_children": node.children,
               "n_leaves": node.leaves, "saved_tokens": node.saved, "ends_sha256": node.ids.hexdigest() if node.ids else node.ends or _NO_ENDS}
    for part, side, depth, node in places:
        yield {"conv_id": node.first, "part": part, "side": side, "at": depth}


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int64(): "bigint", pa.string(): "string", pa.list_(pa.binary()): "array<binary>",
             pa.list_(_SUMS): "array<struct<" + ", ".join(f"{f.name}: {'string' if f.type == pa.string() else 'bigint'}" for f in _SUMS) + ">>"}
    return ", ".join(f"{field.name} {kinds[field.type]}" for field in schema)


def shared_beginnings(paths: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per distinct beginning of any number of turns, from none on.

    ``paths`` has the columns of :func:`conversation_paths`; a path may be
    empty.  A row gives the smallest id of the conversations that start so
    (``conv_id``), the number of turns (``depth``), the parent's ``conv_id``,
    the number of conversations, of longer beginnings by one turn, and of
    beginnings below that nobody continues (itself, if that is so).
    ``saved_tokens`` are the words that need not be read again when each
    beginning below and this one is read once; ``ends_sha256`` is the digest of
    the ids, in order, of the conversations that end here.  An empty table
    gives no row.  All turn records of one conversation must fit in a task.
    """
    paths = stored(paths.select("conv_id", "path"), "conversation-paths")
    if partitions is None:
        partitions = max(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-paths.count() // PATHS_PER_PARTITION))
    whole = pa.schema([*_NODE, *_PLACE, *_BORDER])
    forests = stored(paths.repartitionByRange(partitions, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                     .mapInArrow(lambda batches: _batches(_partition_forest(batches), whole), _ddl(whole)), "conversation-forests")
    borders = forests.where("piece IS NOT NULL").select("part", "side", "piece", "paths", "sums", "ids").repartition(1).sortWithinPartitions("part", "piece")
    placed = pa.schema([*_NODE, *_PLACE])
    merged = stored(borders.mapInArrow(lambda batches: _batches(_merge_borders(batches), placed), _ddl(placed)), "conversation-borders")
    places = merged.where("part IS NOT NULL").select("part", "side", "at", F.col("conv_id").alias("_above"))
    columns = [F.coalesce("parent_conv_id", "_above").alias(c) if c == "parent_conv_id" else c for c in _NODE.names]
    return (forests.where("piece IS NULL").join(places, ["part", "side", "at"], "left").select(columns)
            .union(merged.where("part IS NULL").select(_NODE.names)))
