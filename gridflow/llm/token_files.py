"""Tokenised documents in binary files for training.

A file holds, in little-endian order:

* blocks of up to ``BLOCK_TOKENS`` token ids, each coded as ``simple8b`` words
  followed by the block's escaped ids;
* the document table: document ids, then their numbers of tokens;
* the block table: for each block the offset of its first byte, its number of
  words and of escaped ids;
* the numbers of documents and blocks, and ``MAGIC``.

Blocks are decoded apart from each other, each with a few array operations.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridflow.config import fresh_folder
from gridflow.llm import simple8b
from gridflow.llm.storage import filesystem, stored

MAGIC = b"TOKENS01"
# Stands for a null document id.
NO_ID = -(1 << 63)
BLOCK_TOKENS = 1 << 16
# Text of one file. An encoder starts with no chunks known, which small files would pay for again and again.
FILE_BYTES = 24 << 20
CACHED_CHUNKS = 1_000_000
CACHED_LENGTH = 40
STOPS = frozenset(".,;:!?")


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, for all tasks of a process: each time one is loaded, some memory is never given back."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ChunkEncoder(dict):
    """Token ids of texts, from the tokenizers library.

    The tokenizer drops white space and never joins what it separates, nor a
    letter and a stop behind it, so the ids of a text are those of its chunks. A
    task remembers the ids of short chunks, as little-endian 32-bit integers.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = _tokenizer(tokenizer_file)
        self.model = self.tokenizer.model

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isascii() and chunk.isalpha():
            # Plain words need no normalising or splitting but lower case.
            word = chunk.lower()
            ids = self[word] if word != chunk else _packed([token.id for token in self.model.tokenize(word)])
        elif chunk[-1:] in STOPS and chunk[-2:-1].isascii() and chunk[-2:-1].isalpha():
            ids = self[chunk[:-1]] + self[chunk[-1]]
        else:
            ids = _packed(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        if len(chunk) <= CACHED_LENGTH:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        chunks = (text or "").replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, chunks)), "<u4")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TokenFileWriter:
    """Writes documents to one open binary file, a block at a time."""

    def __init__(self, stream):
        self.stream, self.offset, self.tokens = stream, 0, 0
        self.waiting, self.held = [], 0
        self.documents, self.lengths, self.blocks = [], [], []

    def add(self, document: int, ids: np.ndarray) -> None:
        self.documents.append(document)
        self.lengths.append(len(ids))
        self.tokens += len(ids)
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK_TOKENS:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // BLOCK_TOKENS * BLOCK_TOKENS
            for at in range(0, whole, BLOCK_TOKENS):
                self._write_block(ids[at:at + BLOCK_TOKENS])
            self.waiting, self.held = [ids[whole:]], len(ids) - whole

    def _write_block(self, ids: np.ndarray) -> None:
        words, escaped = simple8b.encode(ids)
        self.blocks.append((self.offset, len(words), len(escaped)))
        self._write(words, escaped)

    def _write(self, *arrays: np.ndarray) -> None:
        for array in arrays:
            self.stream.write(data := array.astype("<u8" if array.dtype.kind == "u" else "<i8").tobytes())
            self.offset += len(data)

    def close(self) -> None:
        if self.held:
            self._write_block(np.concatenate(self.waiting))
        self._write(np.array(self.documents, np.int64), np.array(self.lengths, np.int64),
                    np.array(self.blocks, np.int64).ravel(), np.array([len(self.documents), len(self.blocks)]))
        self.stream.write(MAGIC)


def read_documents(stream) -> Iterator[tuple[int, np.ndarray, bool]]:
    """Parts of documents in file order: document id, token ids, and whether the document ends with them.

    A document that crosses blocks comes in several parts.
    """
    size = stream.size()

    def numbers(at: int, count: int, kind: str = "<i8") -> np.ndarray:
        return np.frombuffer(stream.read_at(8 * count, at), kind)

    if stream.read_at(len(MAGIC), size - len(MAGIC)) != MAGIC:
        raise ValueError("not a complete token file")
    documents, blocks = numbers(size - 24, 2).tolist()
    at = size - 24 - 24 * blocks
    table = numbers(at, 3 * blocks).reshape(-1, 3).tolist()
    at -= 16 * documents
    ids, left = numbers(at, documents).tolist(), numbers(at + 8 * documents, documents).tolist()
    which = 0
    for offset, words, escaped in table:
        tokens = simple8b.decode(numbers(offset, words, "<u8"), numbers(offset + 8 * words, escaped, "<u8"))
        start = 0
        while start < len(tokens):
            part = tokens[start:start + left[which]]
            start += len(part)
            left[which] -= len(part)
            yield ids[which], part, not left[which]
            which += not left[which]


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None,
                      file_bytes: int = FILE_BYTES) -> DataFrame:
    """Tokenise docs (doc_id, text) into files in ascending doc_id order, each of about ``file_bytes`` of text.

    Returns the manifest, which names the files to read: number (ascending with
    doc_id), path, documents and tokens. A task that is run again writes a file
    of another name, which no manifest names. Every document ends with
    ``end_id``; a null text is only that. Documents with equal ids are ordered
    by text, those without an id come first.
    """
    folder = folder or fresh_folder(docs.sparkSession, "token-files")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        encoder, writer, path = ChunkEncoder(tokenizer_file), None, f"{folder}/{number:06d}-{uuid.uuid4().hex}.tokens"
        end = np.array([end_id], "<u4")
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if writer is None:
                    store, place = filesystem(path)
                    store.create_dir(place.rpartition("/")[0], recursive=True)
                    writer = TokenFileWriter(store.open_output_stream(place))
                writer.add(doc_id, np.concatenate([encoder.encode(text.as_py()), end]))
        if writer is not None:
            writer.close()
            writer.stream.close()
            yield pa.RecordBatch.from_pydict({"number": [number], "path": [path], "documents": [len(writer.documents)],
                                              "tokens": [writer.tokens]})

    files = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // file_bytes + 1
    ordered = (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
               .repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(run, "number long, path string, documents long, tokens long"), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and ids_crc32 of every written document.

    ids_crc32 is the checksum of the ids as little-endian 32-bit integers.
    """
    spark = manifest.sparkSession
    files, start = [], 0
    for r in manifest.orderBy("number").select("path", "tokens").collect():  # one row for each file
        files.append((r.path, start))
        start += r.tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                              ["doc_id", "start", "n_tokens", "ids_crc32"])

        for path, start in ((p, s) for b in batches for p, s in zip(*(c.to_pylist() for c in b.columns), strict=True)):
            store, place = filesystem(path)
            rows, ended = [], True
            with store.open_input_file(place) as stream:
                for doc_id, ids, ends in read_documents(stream):
                    data = ids.astype("<u4").tobytes()
                    if ended:
                        rows.append([None if doc_id == NO_ID else doc_id, start, 0, 0])
                    row, ended = rows[-1], ends
                    row[2:] = row[2] + len(ids), zlib.crc32(data, row[3])
                    start += len(ids)
                    if ended and len(rows) >= 10_000:
                        yield out(rows)
                        rows = []
            yield out(rows)

    listed = spark.createDataFrame(files, "path string, start long").repartition(max(1, len(files)))
    return listed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
