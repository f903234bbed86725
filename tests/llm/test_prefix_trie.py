"""The trie against prefixes collected one by one; all conversations are made up."""

import hashlib
from collections import defaultdict

import numpy as np

from tillroll.llm import prefix_trie


def by_hand(conversations):
    """{(smallest member, depth): row} from every prefix of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    rows, below = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].split()) if prefix else 0
        leaves = sum(below[c][0] for c in children[prefix]) or 1
        saved = own + sum(below[c][1] for c in children[prefix])
        below[prefix] = leaves, saved
        digest = hashlib.sha256(",".join(map(str, sorted(ends[prefix]))).encode()).hexdigest()
        rows[min(members[prefix]), len(prefix)] = (
            min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]), len(children[prefix]), leaves, saved, digest)
    return rows


def table(spark, conversations):
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")


def as_rows(nodes):
    rows = [tuple(r) for r in nodes.collect()]
    assert len(rows) == len({r[:2] for r in rows})
    return {r[:2]: r for r in rows}


def test_any_partitioning_gives_all_nodes(spark):
    rng = np.random.default_rng(0)
    said = [("user", "hello there"), ("assistant", "good day to you"), ("user", ""), ("", "one two three"), ("user", "a\tb\nc")]
    conversations = {int(c): tuple(said[i] for i in rng.integers(0, 3 + c % 3, rng.integers(1, 7))) for c in rng.choice(5000, 300, replace=False)}
    conversations |= {c: (said[0], said[1]) for c in range(9000, 9200)}
    conversations |= {9500: (said[0],) * 70, 9501: (said[0],) * 69 + (said[1],)}
    want = by_hand(conversations)
    paths = prefix_trie.conversation_paths(table(spark, conversations))
    for partitions in (1, 7, 60):
        assert as_rows(prefix_trie.shared_beginnings(paths, partitions)) == want


def test_small_pieces_and_long_lists_of_ids(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_IDS_PER_ROW", 3)
    monkeypatch.setattr(prefix_trie, "_ROWS_PER_BATCH", 2)
    conversations = {c: (("user", "same"),) * (1 + (c % 10 == 0)) for c in range(90, 130)}
    assert as_rows(prefix_trie.shared_beginnings(prefix_trie.conversation_paths(table(spark, conversations)), 5)) == by_hand(conversations)


def test_odd_rows(spark):
    turns = spark.createDataFrame([(1, None, None, "b"), (1, 0, "user", None), (2, 3, "", "b"), (2, 4, "user", ""), (3, 1, "r", "t"), (3, 1, "r", "t"), (None, 1, "r", "t")],
                                  "conv_id long, turn long, role string, text string")
    paths = prefix_trie.conversation_paths(turns)
    empty = spark.createDataFrame([(7, b""), (4, b"")], "conv_id long, path binary")
    want = by_hand({1: (("", "b"), ("user", "")), 2: (("", "b"), ("user", "")), 3: (("r", "t"), ("r", "t")), 7: (), 4: ()})
    assert as_rows(prefix_trie.shared_beginnings(paths.union(empty))) == want
    assert prefix_trie.shared_beginnings(paths.limit(0)).collect() == []
