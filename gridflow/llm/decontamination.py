"""Training documents that hold passages of a benchmark.

Words of documents and benchmark items are hashed through masks that ignore
some positions, so that a passage is still found after words were replaced.
Where a document and an item share a hash, their words are compared side by
side: a passage counts if at least four fifths of the words in a window of
``WINDOW`` words agree. The masks miss none of these windows. Shorter items are
searched for as a whole: one word may differ in those of ``SHORT_WINDOW`` words
or more, none in those of fewer.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.llm.storage import stored

# 1: the word counts, 0: any word. Whichever two words of a window are replaced, one mask fits between them.
MASKS = ("10100011111", "111101011", "11010110011")
WINDOW = 13
AGREEING = 11
# The same for items of SHORT_WINDOW words up to WINDOW, of which one word is replaced.
SHORT_MASKS = ("11111", "110111")
SHORT_WINDOW = 8
# Items of fewer words say too little to be searched for.
SHORTEST_ITEM = 5
# Benchmark text that one pass over the documents searches for, in bytes.
PASS_BYTES = 32 << 20

_SEPARATORS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) | 1 for i in range(WINDOW)], np.uint64)
_FILTER_BITS = 22


def folded(text: bytes) -> bytes:
    """A UTF-8 text without letter case, each accented letter written in one way (NFC)."""
    if text.isascii():
        return text.lower()
    # Folding can take a letter and its accents apart, so they are composed again after it.
    composed = unicodedata.normalize("NFC", text.decode("utf-8", "surrogateescape"))
    return unicodedata.normalize("NFC", composed.casefold()).encode("utf-8", "surrogateescape")


def words_of(text: bytes | None) -> np.ndarray:
    """Hashes of the words of a UTF-8 text; letter case and ASCII punctuation don't count."""
    words = folded(text or b"").translate(_SEPARATORS).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def masked_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """One hash for each position at which the mask fits."""
    n = len(words) - len(mask) + 1
    total = np.zeros(max(n, 0), np.uint64)
    for i, keep in enumerate(mask):
        if keep == "1" and n > 0:
            total += words[i:i + n] * _FACTORS[i]
    return total ^ (total >> np.uint64(29))


class Places:
    """Sorted hashes of one mask, with the item and position of each: 16 bytes a word."""

    def __init__(self, mask: str, items: list[tuple[int, np.ndarray]]):
        self.mask = mask
        hashes = [masked_hashes(words, mask) for _, words in items]
        values = np.concatenate([np.empty(0, np.uint64), *hashes])
        order = np.argsort(values, kind="stable")
        self.values = values[order]
        self.item = np.repeat(np.array([n for n, _ in items], np.int32), list(map(len, hashes)))[order]
        self.at = np.concatenate([np.empty(0, np.int32), *(np.arange(len(h), dtype=np.int32) for h in hashes)])[order]
        # Most words of a document are ruled out here, without a search.
        self.bits = np.zeros(1 << _FILTER_BITS, bool)
        self.bits[values >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Item and shift against the text of every place that has a hash of ``words``."""
        hashes = masked_hashes(words, self.mask)
        here = np.flatnonzero(self.bits[hashes >> np.uint64(64 - _FILTER_BITS)])
        first = np.searchsorted(self.values, hashes[here], "left")
        last = np.searchsorted(self.values, hashes[here], "right")
        for at, a, b in zip(here.tolist(), first.tolist(), last.tolist(), strict=True):
            yield from zip(self.item[a:b].tolist(), (at - self.at[a:b]).tolist(), strict=True)


class BenchmarkIndex:
    """Masked hashes of benchmark items (item_id, text), and where they come from."""

    def __init__(self, items: list[tuple[int, bytes | None]]):
        self.items = [(i, w) for i, w in ((i, words_of(t)) for i, t in items) if len(w) >= SHORTEST_ITEM]
        by_length = defaultdict(list)
        for number, (_, words) in enumerate(self.items):
            length = len(words)
            by_length[WINDOW if length >= WINDOW else min(length, SHORT_WINDOW)].append((number, words))
        masks = {WINDOW: MASKS, SHORT_WINDOW: SHORT_MASKS}
        self.places = [Places(mask, items) for length, items in sorted(by_length.items())
                       for mask in masks.get(length, ["1" * length])]

    def search(self, text: bytes | None) -> list[dict]:
        """Passages of ``text`` that agree with an item: item_id, first_word, words and agreeing words."""
        words = words_of(text)
        lines = set()  # item, and how far it is shifted against the text
        for places in self.places:
            lines.update(places.hits(words))
        found = []
        for number, shift in sorted(lines):
            item_id, item = self.items[number]
            first, last = max(shift, 0), min(shift + len(item), len(words))
            same = words[first:last] == item[first - shift:last - shift]
            window, least = (WINDOW, AGREEING) if len(item) >= WINDOW else (len(item), len(item) - (len(item) >= SHORT_WINDOW))
            if len(same) < window:
                continue
            sums = np.convolve(same, np.ones(window, int), "valid")
            good = np.flatnonzero(sums >= least)
            for part in np.split(good, np.flatnonzero(np.diff(good) > window) + 1):
                if len(part):
                    a, b = int(part[0]), int(part[-1]) + window
                    found.append({"item_id": item_id, "first_word": first + a, "words": b - a,
                                  "agreeing": int(same[a:b].sum())})
        return found


def _texts(benchmark: DataFrame) -> DataFrame:
    """The benchmark's different texts, numbered: however often one is repeated, it is searched for once."""
    texts = benchmark.where("text is not null").select(F.col("text").cast("binary").alias("text")).distinct()
    return stored(texts.select(F.monotonically_increasing_id().alias("number"), "text"), "benchmark-texts")


def _indexes(texts: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes over parts of the texts (number, text), each of about PASS_BYTES."""
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = size // PASS_BYTES + 1
    for part in range(parts):
        chosen = texts.where(F.pmod(F.xxhash64("number"), F.lit(parts)) == part)
        yield BenchmarkIndex([(r.number, bytes(r.text)) for r in chosen.collect()])


def overlaps(text: Column, index: BenchmarkIndex) -> Column:
    """The passages that a text shares with the indexed items, as an array."""
    shared = SparkSession.active().sparkContext.broadcast(index)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("words", pa.int64()),
                               ("agreeing", pa.int64())]))

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.search(t.as_py()) for t in texts], kind)

    return F.arrow_udf(run, "array<struct<item_id: long, first_word: long, words: long, agreeing: long>>")(
        text.cast("binary"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each passage that a document shares with a benchmark item.

    doc_id, item_id, first_word (from 0), words and agreeing (words that are the
    same). Null and blank texts share nothing; an item without an id comes back
    with a null one; repeated rows of either table give repeated results; an
    empty table on either side gives an empty result.
    """
    texts, found = _texts(benchmark), None
    for index in _indexes(texts):
        part = docs.select("doc_id", F.inline(overlaps(F.col("text"), index)))
        found = part if found is None else found.union(part)
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).join(texts, "text").select("item_id", "number")
    return found.withColumnRenamed("item_id", "number").join(items, "number").select(
        "doc_id", "item_id", "first_word", "words", "agreeing")


def without_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns."""
    for index in _indexes(_texts(benchmark)):
        docs = docs.where(F.size(overlaps(F.col("text"), index)) == 0)
    return docs
