import pytest
from pyspark.sql import functions as F

from gridflow.llm import mixing
from tests.llm.helpers import DOCS, documents, words


def plain_targets(sizes, weights, share, most):
    """Hand out the budget by weight again and again until no source is above its limit."""
    budget, full = sum(sizes.values()) * share, {}
    while True:
        open_ = [s for s in sizes if s not in full]
        rest, total = budget - sum(full.values()), sum(weights[s] for s in open_)
        targets = full | {s: rest * weights[s] / total for s in open_}
        above = [s for s in open_ if targets[s] > most * sizes[s]]
        if not above:
            return targets
        full |= {s: most * sizes[s] for s in above}


def corpus(spark):
    texts, sources = [], {}
    for number, (source, count) in enumerate([("b", 30), ("a", 200), (None, 11), ("é", 2), ("B", 60)]):
        for i in range(count):
            sources[len(texts)] = source
            texts.append("\n ".join(words(1 + (i * 7 + number) % 90, i)))
    return documents(spark, [*texts, None, "", " \t"], sources)


def test_budgets_are_used_exactly(spark):
    docs = corpus(spark)
    rows = mixing.take(docs, mixing.cyclic_weights(docs, [5.0, 2.0, 1.0]), mixing.word_count(F.col("text"))).collect()
    assert len(rows) == docs.count()
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        assert r.size == len((r.doc.text or "").split())
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.doc.source] = sizes.get(r.doc.source, 0) + r.size
        taken[r.doc.source] = taken.get(r.doc.source, 0) + r.taken
        targets[r.doc.source] = r.target
    expected = plain_targets(sizes, dict(zip(["B", "a", "b", "é", None], [5, 2, 1, 5, 2])), 1.5, 2)
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)
    # In random order: some documents are taken twice and others once, or some once and others not at all.
    again = mixing.take(docs.repartition(5), mixing.cyclic_weights(docs, [5.0, 2.0, 1.0]), mixing.word_count(F.col("text")))
    assert {r.doc.doc_id: r.taken for r in again.collect()} == {r.doc.doc_id: r.taken for r in rows}


def test_mixed_documents_hold_the_words_taken(spark):
    docs = corpus(spark).withColumn("size", F.lit("kept"))
    weights = mixing.cyclic_weights(docs, [1.0, 30.0])
    taken = {r.doc.doc_id: r for r in mixing.take(docs, weights, mixing.word_count(F.col("text"))).collect()}
    found = {}
    for r in mixing.mix(docs, weights).collect():
        assert r.size == "kept" and taken[r.doc_id].doc.text.startswith(r.text)
        found[r.doc_id] = found.get(r.doc_id, 0) + len(r.text.split())
    assert found == {i: r.taken for i, r in taken.items() if r.taken}


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert mixing.mix(docs, mixing.cyclic_weights(docs, [1.0])).count() == 0
    blank = documents(spark, [None, ""])
    assert mixing.mix(blank, mixing.cyclic_weights(blank, [1.0])).count() == 0
