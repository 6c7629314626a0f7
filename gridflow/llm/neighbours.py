"""Nearest neighbours by inner product, with multi-index hashing.

Vectors get binary codes: the signs of their coordinates after a rotation that is
learned from a sample. Codes are cut into substrings, and each substring has its
own index. If two codes differ in at most r bits, one of their m substrings
differs in at most r / m bits, so probing the indexes for these finds every code
within r bits. What is found is ranked by the vectors themselves.

The radius follows from the query: its nearest vectors in the sample tell how
near the result will be at least, and the sample how many bits such vectors
differ in. Queries are searched in blocks of bounded size against all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.llm.storage import stored

CODE_BITS = 128
SUBSTRING_BITS = 16
# Expected number of vectors from which the rotation and the radius are learned.
SAMPLE_ROWS = 10_000
# Queries that one pass over the vectors searches for, in bytes.
PASS_BYTES = 64 << 20
# Share of the near pairs in the sample that must lie within their radius.
WITHIN_RADIUS = 0.98


@dataclass(frozen=True)
class Coder:
    """The learned codes: ``projection`` has a column for each bit; ``margin`` widens the expected distance."""

    projection: np.ndarray
    margin: float = 0.0

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.projection > 0, axis=1)

    def radius(self, cosine: np.ndarray) -> np.ndarray:
        """Bits in which vectors of at least this cosine differ at most."""
        share = np.arccos(np.clip(cosine, -1, 1)) / np.pi
        return np.floor(CODE_BITS * share + self.margin * np.sqrt(CODE_BITS * share * (1 - share))).astype(int)


def learn(sample: np.ndarray, near: int, seed: int = 42, rounds: int = 20) -> Coder:
    """Rotate the sample's main directions so that signs lose as little as possible."""
    dimension = sample.shape[1]
    random = np.random.default_rng(seed)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    _, directions = np.linalg.eigh(unit.T @ unit)
    main = directions[:, ::-1][:, :min(dimension, CODE_BITS)]
    reduced, rotations = unit @ main, []
    for _ in range(-(-CODE_BITS // main.shape[1])):
        rotation, _ = np.linalg.qr(random.normal(size=(main.shape[1],) * 2))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(reduced @ rotation).T @ reduced)
            rotation = (left @ right).T
        rotations.append(main @ rotation)
    coder = Coder(np.concatenate(rotations, axis=1)[:, :CODE_BITS])
    some = unit[:1000]
    cosines = some @ unit.T
    np.fill_diagonal(cosines, -1)
    columns = np.argsort(-cosines, axis=1)[:, :near]
    share = np.arccos(np.clip(np.take_along_axis(cosines, columns, 1), -1, 1)) / np.pi
    codes = coder.codes(unit)
    differing = np.bitwise_count(codes[:len(some), None] ^ codes[columns]).sum(axis=2)
    spread = np.sqrt(np.maximum(CODE_BITS * share * (1 - share), 1))
    margin = np.quantile((differing - CODE_BITS * share) / spread, WITHIN_RADIUS) if len(sample) > near else CODE_BITS
    return Coder(coder.projection, max(0.0, float(margin)))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best ids for each query, best first, each id once."""
    order = np.lexsort((-scores, ids, query))
    query, ids, scores = query[order], ids[order], scores[order]
    fresh = np.r_[True, (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])][:len(query)]
    query, ids, scores = query[fresh], ids[fresh], scores[fresh]
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], ids[kept], scores[kept]


def _nearest_known(ids: np.ndarray, vectors: np.ndarray, known_ids: np.ndarray, known: np.ndarray,
                   k: int) -> list[list[dict]]:
    """The k nearest sample vectors of each query, best first."""
    found = []
    for own, vector in zip(ids, vectors, strict=True):
        scores = (vector * known).sum(axis=1)
        scores[known_ids == own] = -np.inf
        least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        rows = np.flatnonzero((scores >= least) & (known_ids != own))
        _, near, score = _best(np.zeros(len(rows)), known_ids[rows], scores[rows], k)
        found.append([{"vec_id": v, "score": s} for v, s in zip(near.tolist(), score.tolist(), strict=True)])
    return found


class Block:
    """Some vectors with an index for each substring of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, coder: Coder):
        self.ids, self.vectors = ids, vectors
        norms = np.linalg.norm(vectors, axis=1)
        self.shortest, self.longest = norms.min(), norms.max()
        self.codes = coder.codes(vectors)
        self.indexes = [np.unique(part, return_inverse=True) for part in self.codes.view(np.uint16).T]

    def search(self, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, coder: Coder, k: int) -> list[np.ndarray]:
        """query id, vec_id and score of the k best vectors found for each query."""
        # The least cosine that reaches the bound: a long vector's, or a short one's if the bound is negative.
        norm = np.where(bounds < 0, self.shortest, self.longest)
        with np.errstate(invalid="ignore"):
            radius = coder.radius(bounds / (np.linalg.norm(vectors, axis=1) * norm))
        radius[np.isneginf(bounds)] = CODE_BITS
        codes = coder.codes(vectors)
        found = np.zeros((len(ids), len(self.ids)), bool)
        for (values, place), part in zip(self.indexes, codes.view(np.uint16).T, strict=True):
            near = np.bitwise_count(part[:, None] ^ values) <= radius[:, None] // len(self.indexes)
            found |= near[:, place]
        query, row = np.nonzero(found)
        words, own = self.codes.view(np.uint64), codes.view(np.uint64)
        distance = sum(np.bitwise_count(own[query, i] ^ words[row, i]) for i in range(words.shape[1]))
        kept = distance <= radius[query]
        query, row = query[kept], row[kept]
        scores = (vectors[query] * self.vectors[row]).sum(axis=1)
        kept = (scores >= bounds[query]) & (self.ids[row] != ids[query])
        query, row, scores = query[kept], row[kept], scores[kept]
        query, near, scores = _best(query, self.ids[row], scores, k)
        return [ids[query], near, scores]


def _usable(embeddings: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of the vectors that can be compared."""
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        "vec_id is not null and size(vector) > 0"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(vector, x -> x != 0)")
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return vectors.where(F.size("vector") == (sizes.size if sizes else 0))


def nearest(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the nearest vectors found for each query.

    Queries are the rows of embeddings (vec_id, embedding) for which
    ``is_query`` holds; all other rows are candidates, and so are other queries.
    Nearest is the largest inner product, ties go to the smaller vec_id. Vectors
    that are null, zero or hold null or non-finite components take no part, nor
    do those of another length than most. A repeated vec_id counts once, with
    its best score. An empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    usable = stored(_usable(embeddings), "vectors")
    count = usable.count()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, SAMPLE_ROWS / count)
    sample = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int((1 << 20) * share) + 1).toArrow()
    sample_ids, known = sample["vec_id"].to_numpy(), _matrix(sample["vector"])
    if not len(known):
        first = usable.limit(1).toArrow()
        sample_ids, known = first["vec_id"].to_numpy(), _matrix(first["vector"])
    coder = spark.sparkContext.broadcast(learn(known, k))
    shared = spark.sparkContext.broadcast((sample_ids, known))

    pairs = pa.list_(pa.struct([("vec_id", pa.int64()), ("score", pa.float64())]))

    def search_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _nearest_known(batch.column(0).to_numpy(), _matrix(batch.column(1)), *shared.value, k)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pairs)], ["vec_id", "vector", "near"])

    queries = stored(usable.where(is_query).mapInArrow(
        search_sample, "vec_id long, vector array<double>, near array<struct<vec_id: long, score: double>>"), "queries")
    found = queries.select(F.col("vec_id").alias("query_id"), F.inline("near"))
    # The k-th nearest of all vectors is at least as near as the k-th of the sample.
    least = F.when(F.size("near") == k, F.col("near")[k - 1]["score"]).otherwise(F.lit(float("-inf"))).alias("least")
    passes = queries.count() * known.shape[1] * 8 // PASS_BYTES + 1
    for number in range(passes):
        table = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).select("vec_id", "vector", least).toArrow()
        if not table.num_rows:
            continue
        block = spark.sparkContext.broadcast((table["vec_id"].to_numpy(), _matrix(table["vector"]), table["least"].to_numpy()))

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            ids, vectors, bounds = block.value
            for batch in batches:
                if not batch.num_rows:
                    continue
                index = Block(batch.column(0).to_numpy(), _matrix(batch.column(1)), coder.value)
                for at in range(0, len(ids), 64):
                    part = slice(at, at + 64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in index.search(ids[part], vectors[part], bounds[part], coder.value, k)],
                        ["query_id", "vec_id", "score"])

        found = found.union(usable.mapInArrow(search, "query_id long, vec_id long, score double"))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
