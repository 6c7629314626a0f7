"""A trie of conversations, by the turns that they begin with.

Equal conversations are first reduced to one path of turn ids. Paths are then put in
order and cut into shards, so a shard holds the prefixes between two paths, however
many conversations begin alike. Each shard is packed into a double-array trie and
walked for its nodes. Only nodes on a shard's first or last path can go on in
another shard; their figures are merged in the end.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.llm.storage import stored

# A shard has about this many turns at most, and a hashed text of ids this many conversation ids.
TURNS_PER_SHARD = 2_000_000
IDS_PER_BLOCK = 4096
NODES = ("node string, parent string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, chars long, ends_sha256 string")


class DoubleArrayTrie:
    """Child ``turn`` of state ``s`` is state ``base[s] + turn``, if ``check`` of that names ``s``.

    State 0 is the root. A state gets all its children at once.
    """

    def __init__(self):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1)
        self.check[0], self.low = 0, 1  # slots below ``low`` are taken, or too scattered to search

    def _reach(self, size: int) -> None:
        while len(self.check) < size:
            self.base = np.concatenate([self.base, np.zeros_like(self.base)])
            self.check = np.concatenate([self.check, np.full(len(self.check), -1)])

    def _free(self, start: int, count: int) -> np.ndarray:
        """The first free slots from ``start``."""
        size = 2 * count + 64
        while True:
            self._reach(start + size)
            free = np.flatnonzero(self.check[start:start + size] < 0)
            if len(free) >= count:
                return free[:count] + start
            size *= 2

    def _fit(self, turns: np.ndarray) -> int:
        """A base that puts several children into free slots."""
        offsets, start, count = turns - turns[0], self.low, max(1, 50_000 // len(turns))
        while True:
            slots = self._free(start, count)
            self._reach(int(slots[-1] + offsets[-1]) + 1)
            fits = np.flatnonzero((self.check[slots[:, None] + offsets] < 0).all(axis=1))
            if len(fits):
                first = int(slots[fits[0]])
                if np.count_nonzero(self.check[self.low:first] >= 0) > 0.95 * (first - self.low):
                    self.low = first
                return first - int(turns[0])
            start = int(slots[-1]) + 1

    def add(self, states: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """New states for the children; rows are different and in order of state and turn."""
        starts = np.flatnonzero(np.r_[True, states[1:] != states[:-1]])
        sizes = np.diff(np.r_[starts, len(states)])
        for i in np.flatnonzero(sizes > 1)[np.argsort(-sizes[sizes > 1], kind="stable")]:
            state, family = states[starts[i]], turns[starts[i]:starts[i] + sizes[i]]
            self.base[state] = base = self._fit(family)
            self.check[base + family] = state
        single = starts[sizes == 1]
        if len(single):
            slots = self._free(self.low, len(single))
            self.base[states[single]] = slots - turns[single]
            self.check[slots] = states[single]
        return self.base[states] + turns


def _numbered(turns: np.ndarray, states: np.ndarray, number: np.ndarray, known: int) -> int:
    """Number turns met for the first time, those of one state side by side."""
    new = number[turns] < 0
    turns, states = turns[new], states[new]
    _, first = np.unique(turns, return_index=True)
    first = first[np.argsort(states[first], kind="stable")]
    number[turns[first]] = known + np.arange(len(first))
    return known + len(first)


def _nodes_of_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of paths (ids, chars, conv_id, n_convs, ends_sha256) in order.

    A node that may go on in another shard is named in ``node``; its figures
    leave out the children that are named too.
    """
    table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    ids, chars = (table[name].combine_chunks() for name in ("ids", "chars"))
    offsets = ids.offsets.to_numpy().astype(np.int64)
    starts, lengths = offsets[:-1], np.diff(offsets)
    ids = ids.flatten()
    raw, chars = ids.dictionary_encode().indices.to_numpy(), chars.flatten().to_numpy()
    starts = starts - offsets[0]
    members, first_id = table["n_convs"].to_numpy(), table["conv_id"].to_numpy()

    trie, number, known = DoubleArrayTrie(), np.full(int(raw.max(initial=-1)) + 1, -1), 0
    paths, states = np.arange(len(table)), np.zeros(len(table), np.int64)
    levels = [(paths, states)]
    while len(paths := paths[lengths[paths] >= len(levels)]):
        at, states = starts[paths] + len(levels) - 1, levels[-1][1][np.isin(levels[-1][0], paths, assume_unique=True)]
        known = _numbered(raw[at], states, number, known)
        edges, which = np.unique(np.stack([states, number[raw[at]]], axis=1), axis=0, return_inverse=True)
        levels.append((paths, trie.add(edges[:, 0], edges[:, 1])[which.ravel()]))

    size = len(trie.check)
    depth, n_convs, n_children, n_leaves, saved, length = (np.zeros(size, np.int64) for _ in range(6))
    conv_id, end, name = np.full(size, np.iinfo(np.int64).max), np.full(size, -1), {}
    for level, (paths, states) in enumerate(levels):
        np.add.at(n_convs, states, members[paths])
        np.minimum.at(conv_id, states, first_id[paths])
        depth[states] = level
        if level:
            length[states] = chars[starts[paths] + level - 1]
        ended = lengths[paths] == level
        end[states[ended]] = paths[ended]
    for path in {0, len(table) - 1}:
        digest = hashlib.sha256()
        for level in range(lengths[path] + 1):
            if level:
                digest.update(ids[int(starts[path]) + level - 1].as_py().encode())
            paths, states = levels[level]
            name[int(states[np.searchsorted(paths, path)])] = digest.hexdigest()
    named = np.zeros(size, bool)
    named[list(name)] = True

    nodes = [np.unique(states) for _, states in levels]
    for level in reversed(nodes):
        whole = level[~named[level]]
        n_leaves[whole] += n_children[whole] == 0
        saved[whole] += (n_convs[whole] - 1) * length[whole]
        above = trie.check[whole]
        np.add.at(n_children, above, 1)
        np.add.at(n_leaves, above, n_leaves[whole])
        np.add.at(saved, above, saved[whole])
    nodes = np.concatenate(nodes)
    above = trie.check[nodes]
    parent = [name.get(int(s)) if node else None for s, node in zip(above, nodes, strict=True)]
    ends = table["ends_sha256"].combine_chunks().take(pa.array(end[nodes], mask=end[nodes] < 0))
    yield pa.RecordBatch.from_arrays(
        [pa.array([name.get(int(s)) for s in nodes], pa.string()), pa.array(parent, pa.string()), pa.array(conv_id[nodes]),
         pa.array(depth[nodes]), pa.array(conv_id[above], mask=named[above]), *(
             pa.array(a[nodes]) for a in (n_convs, n_children, n_leaves, saved, length)), ends.cast(pa.string())],
        [column.split()[0] for column in NODES.split(", ")])


def _merge_upwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add what each named node holds to its parent; the deepest come first."""
    below = defaultdict(lambda: np.zeros(3, np.int64))
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            children, leaves, saved = below.pop(row["node"], np.zeros(3, np.int64)).tolist()
            row["n_children"] += children
            row["n_leaves"] += leaves + (row["n_children"] == 0)
            row["saved_tokens"] += saved + (row["n_convs"] - 1) * row["chars"]
            if row["parent"] is not None:
                below[row["parent"]] += (1, row["n_leaves"], row["saved_tokens"])
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """path and the hash of all its ids; its blocks of ids follow each other."""
    path, digest = None, None
    for batch in batches:
        done = []
        for following, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if following == path:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((path, digest.hexdigest()))
            path, digest = following, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], pa.string()) for i in (0, 1)], ["path", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([digest.hexdigest()])], ["path", "ends_sha256"])


def _turn_id(turn: Column) -> Column:
    role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
    return F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of a trie of conversations (conv_id, turns: array of role and text).

    A node stands for the conversations that begin with the same turns; the root
    (depth 0) stands for all. Returns for each: conv_id (the smallest of them),
    depth, parent_conv_id (the parent's conv_id), n_convs, n_children, n_leaves
    (nodes without children below it, or itself), saved_tokens (characters that
    sharing each turn from the node downwards saves) and ends_sha256 (hash of the
    comma-joined ids, in order, of conversations that end here).

    A role or text that is null is empty, null turns are none. Rows that repeat
    count once; a conv_id with different turns counts for each. Rows without a
    conv_id take no part. An empty table has no nodes, not even a root. A single
    conversation has to fit into a task.
    """
    spark = conversations.sparkSession
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    paths = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform(turns, _turn_id).alias("ids"),
        F.transform(turns, lambda t: F.coalesce(F.char_length(t["text"]), F.lit(0)).cast("long")).alias("chars"))
    paths = paths.withColumn("path", F.md5(F.array_join("ids", "").cast("binary")))
    blocks = stored(paths.groupBy("path", F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block")).agg(
        F.array_sort(F.collect_set("conv_id")).alias("members"), F.first("ids").alias("ids"), F.first("chars").alias("chars")),
        "conversation-paths")
    ends = (blocks.select("path", "block", F.array_join(F.col("members").cast("array<string>"), ",").alias("text"))
            .repartition("path").sortWithinPartitions("path", "block").select("path", "text")
            .mapInArrow(_hash_ends, "path string, ends_sha256 string"))
    distinct = stored(blocks.groupBy("path").agg(
        F.first("ids").alias("ids"), F.first("chars").alias("chars"), F.min(F.get("members", F.lit(0))).alias("conv_id"),
        F.sum(F.size("members")).alias("n_convs")).join(ends, "path").drop("path"), "distinct-paths")

    turns = distinct.agg(F.sum(F.size("ids"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), turns // TURNS_PER_SHARD)
    nodes = stored(distinct.repartitionByRange(shards, "ids").sortWithinPartitions("ids").mapInArrow(_nodes_of_shard, NODES),
                   "trie-nodes")
    # Named nodes lie on two paths of each shard, which is little enough for one task.
    upper = nodes.where("node is not null").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("chars").alias("chars"), F.max("ends_sha256").alias("ends_sha256"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    upper = upper.withColumn("parent_conv_id", F.lit(None).cast("long")).select(nodes.columns)
    upper = stored(upper.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_merge_upwards, NODES), "upper-nodes")
    inner = nodes.where("node is null")
    below = inner.where("parent is not null").union(upper).drop("parent_conv_id").join(
        upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
    return inner.where("parent is null").unionByName(below).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
