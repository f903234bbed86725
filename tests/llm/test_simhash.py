"""SimHash fingerprints and groups against direct definitions and all pairs."""

import numpy as np
import xxhash

from tillroll.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_pairs(values, ids):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 2:
                root[find(i)] = find(j)
    least = {}
    for i, d in enumerate(ids):
        least[find(i)] = min((x for x in (d, least.get(find(i))) if x is not None), default=None)
    return [least[find(i)] for i in range(len(ids))]


def test_fingerprints_and_groups_on_odd_rows(spark):
    rng = np.random.default_rng(7)
    base = [f"word{i}" for i in rng.integers(0, 400, 3000)]
    texts = [None, "", "one", "One two", "é b c\td", "a b c a b c", " ".join(base), " ".join(base[:-1] + ["other"]), " ".join(base), "plain text here now"]
    ids = [5, 4, 3, None, 9, 10, 20, 11, 11, 30]
    frame = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id long, text string, fingerprint int")
    got = simhash.near_duplicate_groups(frame).collect()
    want = [plain_fingerprint(t) for t in texts]
    rows = zip(ids, want, groups_by_pairs(want, ids))
    assert sorted(((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got), key=str) == sorted(rows, key=str)
    kept = simhash.drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert kept.count() == len({r["group_fingerprint"] for r in got})


def test_tree_search_loses_no_pair(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", 40)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 150).astype(np.uint64)
    values = np.unique(np.concatenate([centres] + [
        centres[rng.integers(0, 150, 400)] ^ (np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64))
        for _ in range(3)]))
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = simhash.similar_fingerprints(frame)
    roots = {r["node"]: r["root"] for r in simhash.connected_components(links).collect()}
    got = [roots.get(int(v), int(v)) for v in values.view(np.int64)]
    want = groups_by_pairs([int(v) for v in values], [int(v) for v in values.view(np.int64)])
    assert got == want


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
