"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; two documents are linked if their
fingerprints differ in at most ``max_distance`` bits, and linked documents form
components.

Search: the fingerprint is cut into so few segments that at least one of them
differs by at most one bit (three segments for four bits). Each segment is
indexed once as it is and once for each of its bits with that bit left out.
Fingerprints that meet under one of these keys are compared in full.

Copies share a fingerprint, so only distinct fingerprints are indexed, however
many documents a group of copies has. Inside a key's bucket a search tree links
what is near, so that a bucket gives fewer links than members, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.llm.components import connected_components
from gridflow.llm.joins import join_to_groups
from gridflow.llm.storage import stored

BITS = 64
HASH_SEED = 42
# Up to this size a bucket's members are compared pairwise in one vectorised pass.
SMALL_BUCKET = 32
# A larger bucket is passed on and compared in blocks of about this many fingerprints.
BLOCK = 1 << 20

_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text shorter than a shingle counts as one shingle; one without words is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = (ends - lengths + 1)[: max(1, len(words) - shingle_words + 1)]
    ends = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)),
                         np.uint64, len(starts))
    columns = hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every document."""

    def run(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return docs.select("doc_id", F.arrow_udf(run, "long")(F.col("text").cast("binary")).alias("fingerprint"))


def segments(max_distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment: as few as leave one with at most one differing bit."""
    count = max_distance // 2 + 1
    edges = [round(i * BITS / count) for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def segment_keys(value: Column, max_distance: int) -> Column:
    """All index keys of a fingerprint: tag in the upper half, the segment's other bits in the lower."""
    keys = []
    for number, (low, width) in enumerate(segments(max_distance)):
        segment = F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << width) - 1))
        for bit in range(-1, width):
            tag = (number * (BITS + 1) + bit + 1) << 32
            kept = segment if bit < 0 else segment.bitwiseAND(F.lit(((1 << width) - 1) ^ (1 << bit)))
            keys.append(kept.bitwiseOR(F.lit(tag)))
    return F.array(*keys)


def _tree(members: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join the members of a bucket exactly as all their near pairs would."""
    left = members
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_distance
            if near.any():
                found, left = left[near], left[~near]
                yield np.full(len(found), at), found
                reached.extend(found)


def _links(keys: np.ndarray, values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within whole buckets; keys are sorted."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    size_of = np.repeat(sizes, sizes)
    found = []
    small = (size_of > 1) & (size_of <= SMALL_BUCKET)
    k, v = keys[small], values[small]
    for step in range(1, min(SMALL_BUCKET, int(size_of[small].max(initial=1)))):
        a, b = v[:-step], v[step:]
        near = (k[:-step] == k[step:]) & (np.bitwise_count(a ^ b) <= max_distance)
        found.append((a[near], b[near]))
    for i in np.flatnonzero(sizes > SMALL_BUCKET):
        found.extend(_tree(np.unique(values[starts[i]:starts[i] + sizes[i]]), max_distance))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    pairs = np.stack([np.concatenate(side) for side in zip(*found)], axis=1)
    pairs.sort(axis=1)
    pairs = np.unique(pairs, axis=0)
    return pairs[:, 0], pairs[:, 1]


def _bucket_links(index: DataFrame, max_distance: int, block: int | None) -> DataFrame:
    """Links a, b within the buckets of ``index`` (key, value); key is null there.

    A bucket of more than ``block`` members isn't held: its rows come back as
    key and a, with b null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(key, a, b):
            n = len(a)
            return pa.RecordBatch.from_arrays(
                [pa.nulls(n, pa.int64()) if key is None else pa.array(np.full(n, key)), pa.array(a.view(np.int64)),
                 pa.nulls(n, pa.int64()) if b is None else pa.array(b.view(np.int64))], ["key", "a", "b"])

        held: list[np.ndarray] = []
        held_key, count, passing = None, 0, False
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            values = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            if not len(keys):
                continue
            first = int(np.searchsorted(keys, held_key, "right")) if held_key is not None else 0
            last = int(np.searchsorted(keys, keys[-1], "left"))
            if first:  # more of the bucket that the last batch ended with
                if passing:
                    yield out(held_key, values[:first], None)
                else:
                    held.append(values[:first])
                    count += first
            if not passing and block and count > block:
                passing = True
                for part in held:
                    yield out(held_key, part, None)
                held = []
            if first == len(keys):
                continue
            if held:
                members = np.concatenate(held)
                yield out(None, *_links(np.full(len(members), held_key), members, max_distance))
            if last > first:
                yield out(None, *_links(keys[first:last], values[first:last], max_distance))
            start = max(first, last)
            held_key, held, count, passing = keys[-1], [values[start:]], len(keys) - start, False
        if held:
            members = np.concatenate(held)
            yield out(None, *_links(np.full(len(members), held_key), members, max_distance))

    return index.mapInArrow(run, "key long, a long, b long")


def near_links(distinct: DataFrame, max_distance: int, block: int = BLOCK) -> DataFrame:
    """Links a, b that connect all distinct fingerprints (column fingerprint) as near pairs do."""
    index = (distinct.select(F.explode(segment_keys(F.col("fingerprint"), max_distance)).alias("key"),
                             F.col("fingerprint").alias("value"))
             .repartition("key").sortWithinPartitions("key"))
    found = stored(_bucket_links(index, max_distance, block), "fingerprint-links")
    links = found.where("b is not null").select("a", "b")
    large = found.where("b is null")
    largest = large.groupBy("key").count().agg(F.max("count")).first()[0]
    if largest:
        # Every pair of blocks of a large bucket becomes a bucket of its own.
        parts = 2 * largest // block + 1
        part = F.pmod(F.xxhash64("a"), F.lit(parts))
        pairs = large.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        blocks = (pairs.select(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("key"),
                               F.col("a").alias("value"))
                  .repartition("key").sortWithinPartitions("key"))
        links = links.union(_bucket_links(blocks, max_distance, None).select("a", "b"))
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    component_id is the smallest doc_id that links reach, the document's own
    included. Null and blank texts have fingerprint zero and are linked like
    any other; repeated rows come back as often as they are given; other
    columns are ignored; an empty table gives an empty result.
    """
    printed = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("members")),
                      "distinct-fingerprints")
    roots = connected_components(near_links(distinct, max_distance))
    groups = stored(distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .withColumn("root", F.coalesce("root", "fingerprint")), "fingerprint-groups")
    components = groups.groupBy("root").agg(F.min("first_doc").alias("component_id"), F.count("*").alias("members"))
    named = join_to_groups(groups.withColumnRenamed("members", "documents"), components, ["root"], groups.count()).select(
        "fingerprint", "component_id", F.col("documents").alias("members"))
    return join_to_groups(printed, stored(named, "fingerprint-components"), ["fingerprint"], printed.count()).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0").alias("fingerprint"), "component_id")
