from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridflow.llm.sharding import assign_shards, range_of
from tests.llm.helpers import DOCS, documents, words


def placed(docs, shards):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    rows = assign_shards(docs, shards, size, F.col("text")).select("record.*", "size", "shard", "slot").collect()
    slots = defaultdict(list)
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 8
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return rows


def shard_sizes(rows, shards):
    sizes = [0] * shards
    for r in rows:
        sizes[r.shard] += r.size
    return sizes


def test_sizes_are_near_equal_and_copies_together(spark):
    texts = [" ".join(words(5 + i % 50, i // 3)) for i in range(6000)] + [" ".join(words(2000, i)) for i in range(5)]
    rows = placed(documents(spark, texts), 6)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = shard_sizes(rows, 6)
    largest = max(r.size for r in rows)
    assert max(sizes) - min(sizes) < 2 * largest + 0.02 * sum(sizes) / 6
    shards = defaultdict(set)
    for r in rows:
        shards[r.text].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 5  # only where a shard ends


@pytest.mark.parametrize("common", [None, "a made-up text that very many documents share"])
def test_a_third_of_all_rows_alike(spark, common):
    docs = documents(spark, [" ".join(words(8, i)) for i in range(4000)] + [common] * 2000)
    rows = placed(docs, 8)
    sizes = shard_sizes(rows, 8)
    assert len(rows) == 6000 and max(sizes) < 1.03 * min(sizes)
    # The place doesn't depend on how the rows are split into partitions.
    again = placed(docs.repartition(7), 8)
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again}


def test_odd_tables(spark):
    assert placed(spark.createDataFrame([], DOCS), 4) == []
    assert len(placed(documents(spark, [None]), 4)) == 1
    rows = [(1, "a", None, None, "x")] * 50 + [(None, None, None, None, None)] * 50
    clashing = spark.createDataFrame(rows, DOCS).withColumnsRenamed({"lang": "key", "source": "range", "note": "part"})
    size = assign_shards(clashing, 4, F.lit(None).cast("long"), F.col("text"))
    assert size.count() == 100 and len(placed(clashing, 4)) == 100


def test_binary_search(spark):
    splitters = [3, 7, 8, 20]
    found = spark.range(25).select("id", range_of(F.col("id"), splitters).alias("range")).collect()
    assert all(r.range == sum(s <= r.id for s in splitters) for r in found)
