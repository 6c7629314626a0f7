"""Token counts of a byte-pair vocabulary, without making the tokens' ids.

A text starts as one symbol per character. A heap holds all adjacent pairs that
form a known piece; the best-ranked pair is merged again and again, and a linked
list keeps the neighbours at hand. Every merge takes one from the count.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Chunks up to this length are remembered by a worker, this many at most.
CACHED_LENGTH = 40
CACHED_CHUNKS = 1_000_000


class PairMerger(dict):
    """Counts tokens as the library does for a byte-pair model file with byte fallback.

    The dictionary remembers the counts of short chunks: a space, the word
    behind it. No piece goes from a word into the next space, so chunks merge
    apart from each other.
    """

    def __init__(self, model_file: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = range(model.get_piece_size())
        if not any(map(model.is_byte, pieces)):
            raise ValueError(f"{model_file} has no byte fallback")
        # Rank of each piece that merging can make: 0 is the best.
        self.ranks = {model.id_to_piece(i): -model.get_score(i) for i in pieces
                      if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ranks):
            raise ValueError(f"{model_file} has pieces that span words")
        self.chunks = re.compile(f"{SPACE}+[^{SPACE}]*").findall

    def __missing__(self, chunk: str) -> int:
        count = self.merge(chunk)
        if len(chunk) <= CACHED_LENGTH:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = count
        return count

    def merge(self, chunk: str) -> int:
        """Initial symbols less merges, plus the further bytes of characters that are no piece."""
        symbols, ranks = list(chunk), self.ranks
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        heap = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0:
                rank = ranks.get(symbols[left] + symbols[right])
                if rank is not None:
                    heapq.heappush(heap, (rank, left, right, len(symbols[left]) + len(symbols[right])))

        for i in range(n - 1):
            offer(i, i + 1)
        count = n
        while heap:
            _, left, right, length = heapq.heappop(heap)
            # A side that has merged meanwhile has another length or is empty.
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != length:
                continue
            symbols[left] += symbols[right]
            symbols[right] = ""
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            count -= 1
            offer(before[left], left)
            offer(left, after[left])
        return count + sum(len(s.encode()) - 1 for s in symbols if s and s not in ranks)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, self.chunks(SPACE + text.replace(" ", SPACE))))


@cache
def merger_of(model_file: str) -> PairMerger:
    """One merger for each worker process, so that later tasks know the chunks of earlier ones."""
    return PairMerger(model_file)


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens of a text, without special tokens; 0 for null and empty texts."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger = merger_of(model_file)
        for texts in batches:
            yield pa.array(np.fromiter((merger.count(t.as_py()) for t in texts), np.int64, len(texts)))

    return F.arrow_udf(run, "long")(text)


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit) of every document.

    ``model_file`` must be readable on every executor. Null texts count as
    empty; repeated rows come back repeated; other columns are ignored.
    """
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       token_count(F.col("text"), model_file).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit)
