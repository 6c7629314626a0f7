import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from gridflow.llm.prefix_trie import DoubleArrayTrie, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string, node string"


def plain_trie(conversations):
    """All nodes of (conv_id, turns), from plain sets of prefixes."""
    members, ends = defaultdict(set), defaultdict(set)
    for conv_id, turns in conversations:
        path = tuple((r or "", t or "") for r, t in turns or [])
        ends[path].add(conv_id)
        for d in range(len(path) + 1):
            members[path[:d]].add((conv_id, path))
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        rows.append((min(members[path])[0], len(path), min(members[path[:-1]])[0] if path else None, len(members[path]),
                     len(children[path]), leaves[path], saved[path],
                     hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, conversations):
    rows = spark.createDataFrame([(c, t, "x", "y") for c, t in conversations], SCHEMA)
    return sorted(map(tuple, prefix_trie(rows).collect()), key=str)


def made_up(seed, count, texts):
    """Invented conversations that often begin alike."""
    rng = random.Random(seed)
    return [(i * 7 - 500 * seed, [("user" if d % 2 == 0 else None, rng.choice(texts)) for d in range(rng.randint(0, 6))])
            for i in range(count)]


@pytest.mark.parametrize("shards", ["1", "8", "60"])
def test_equals_plain_trie(spark, shards):
    conversations = made_up(1, 900, ["yes", "no", "", None, "🙂 漢字"]) + made_up(2, 300, [f"text {i}" for i in range(40)])
    conversations += [(50_000 + i, [("user", "yes"), ("bot", "no"), ("user", "yes")]) for i in range(9000)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        assert found(spark, conversations) == plain_trie(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_odd_rows(spark):
    rows = [(1, None), (2, []), (2, []), (3, [("a:", "b")]), (4, [("a", ":b")]), (3, [("a:", "c")])]
    assert found(spark, [*rows, (None, [("a", "b")])]) == plain_trie(rows)
    assert found(spark, []) == []
    long = [(1, [("u", "word " * 100_000)] * 3000), (2, [("u", "word " * 100_000)] * 10)]
    assert found(spark, [(c, t[:20]) for c, t in long]) == plain_trie([(c, t[:20]) for c, t in long])
    deep = [(c, [("u", "x")] * (3000 // c)) for c in (1, 2, 3)]
    assert found(spark, deep) == plain_trie(deep)


def test_states_are_found_again():
    rng, trie = np.random.default_rng(3), DoubleArrayTrie()
    states, edges = np.array([0]), {}
    for _ in range(5):
        pairs = sorted({(int(s), int(t)) for s in rng.choice(states, 400) for t in rng.integers(0, 3000, rng.integers(1, 6))})
        added = trie.add(*np.array(pairs).T)
        edges.update(zip(pairs, added.tolist(), strict=True))
        states = added
    assert len(set(edges.values())) == len(edges) and 0 not in edges.values()
    for (state, turn), child in edges.items():
        assert trie.base[state] + turn == child and trie.check[child] == state
    assert max(edges.values()) < 4 * len(edges)
