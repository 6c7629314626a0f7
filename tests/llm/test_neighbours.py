import numpy as np
from pyspark.sql import functions as F

from gridflow.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label string"


def plain_nearest(rows, is_query, k):
    """Every query's k best by comparing it with all other vectors."""
    ids = np.array([i for i, _ in rows])
    vectors = np.array([np.float32(v) for _, v in rows], float)
    found = {}
    for i in ids[[is_query(i) for i in ids]]:
        scores = (vectors * vectors[ids == i][0]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
        found[int(i)] = [(int(ids[j]), float(scores[j])) for j in order]
    return found


def searched(df, every, k):
    found = {}
    for r in neighbours.nearest(df, F.col("vec_id") % every == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_recall_against_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS", 800)
    monkeypatch.setattr(neighbours, "PASS_BYTES", 20_000)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 32)) * rng.uniform(0.5, 2, size=(4000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = searched(spark.createDataFrame([(*r, None) for r in rows], SCHEMA), 40, 20)
    expected = plain_nearest(rows, lambda i: i % 40 == 0, 20)
    assert found.keys() == expected.keys() and all(len(v) == 20 for v in found.values())
    hits = sum(len({v for v, _ in found[q]} & {v for v, _ in expected[q]}) for q in found)
    assert hits >= 0.9 * 20 * len(found)


def test_query_that_points_away_from_vectors_of_uneven_length(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS", 300)
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(2000, 32)) * 0.1 + 1) * rng.uniform(0.2, 5, size=(2000, 1))
    vectors[0] = -1
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = searched(spark.createDataFrame([(*r, None) for r in rows], SCHEMA), 2000, 20)
    expected = plain_nearest(rows, lambda i: i == 0, 20)
    assert expected[0][0][1] < 0 and [v for v, _ in found[0]] == [v for v, _ in expected[0]]


def test_odd_rows_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    same = [(i, [1.0, 2.0]) for i in range(10, 40)]
    rows = [(0, [1.0, 1.0]), (5, [3.0, -1.0]), *same]
    odd = [(41, None), (42, []), (43, [0.0, 0.0]), (44, [nan, 1.0]), (45, [inf, 1.0]), (46, [None, 1.0]), (47, [1.0, 2.0, 3.0])]
    found = searched(spark.createDataFrame([(*r, "x") for r in rows + odd + same[:3]], SCHEMA), 5, 20)
    assert found == plain_nearest(rows, lambda i: i % 5 == 0, 20)


def test_few_and_no_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 1.0])]
    assert searched(spark.createDataFrame([(*r, None) for r in rows], SCHEMA), 2, 20) == {0: [(1, 0.5)]}
    assert searched(spark.createDataFrame([], SCHEMA), 2, 20) == {}
