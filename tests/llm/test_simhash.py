import re
from itertools import combinations

import numpy as np
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from gridflow.llm import simhash
from tests.llm.helpers import DOCS, documents, words


def plain_fingerprint(text, length=4):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(found[i:i + length]) for i in range(max(1, len(found) - length + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, distance):
    """The smallest position that near pairs reach, for each value."""
    root = list(range(len(values)))
    for _ in values:
        for a, b in combinations(range(len(values)), 2):
            if (values[a] ^ values[b]).bit_count() <= distance:
                root[a] = root[b] = min(root[a], root[b])
    return root


@given(st.text(alphabet="aB \t\n\x0b\x1c éÉ.", max_size=60))
def test_fingerprint_equals_plain_form(text):
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_segments_leave_one_with_at_most_one_bit():
    for distance in range(9):
        parts = simhash.segments(distance)
        assert sum(width for _, width in parts) == 64
        assert distance < 2 * len(parts)


def test_near_duplicates_equal_all_pairs(spark):
    base = words(300, 1)
    texts = [" ".join(base[:i] + ["other"] * (i % 3) + base[i + i % 3:]) for i in range(0, 300, 6)]
    texts += [" ".join(words(40, seed)) for seed in range(2, 20)] + [None, "", " \n", "One two", "one TWO", texts[3]]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    values = [plain_fingerprint(t) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{v:016x}" for v in values]
    assert [found[i].component_id for i in range(len(texts))] == plain_components(values, 4)


def test_large_buckets_are_linked_in_blocks(spark):
    rng = np.random.default_rng(5)
    values = {int(rng.integers(0, 1 << 60)) for _ in range(30)}
    centre = 0x0123456789ABCDEF
    for _ in range(300):
        value = centre
        for bit in rng.choice(20, 3):
            value ^= 1 << int(bit)
        values.add(value)
    values = sorted(values)
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(3)
    expected = plain_components(values, 4)
    for block in (1 << 20, 40):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
        try:
            links = [(r.a, r.b) for r in simhash.near_links(distinct, 4, block).collect()]
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        assert all((a ^ b).bit_count() <= 4 for a, b in links)
        root = {v: i for i, v in enumerate(values)}
        changed = True
        while changed:
            changed = False
            for a, b in links:
                if root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
        assert [root[v] for v in values] == expected


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).collect() == []
