"""Web archives: pages written as compressed WARC records, and a reader that splits the files.

Every record is a gzip member of its own. A reading task gets a range of bytes.
It looks for the first place in its range where a gzip member begins whose
content begins like a WARC record, and reads all records that start within the
range, the last one to its end. So each record is read by exactly one task.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.config import fresh_folder
from gridflow.llm.storage import filesystem, stored

MAGIC = b"\x1f\x8b\x08"
GZIP = 31  # zlib's window setting for gzip members
READ_BYTES = 1 << 20
SPLIT_BYTES = 32 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"

RECORD_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
RECORD_COLUMNS = ("record_id string, record_type string, target_uri string, refers_to string, "
                  "payload_digest string, payload_bytes long, payload binary")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record; with ``refers_to`` a revisit, which keeps the payload's length and digest only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": "sha1:" + sha1_base32(payload),
        "WARC-Refers-To": None if refers_to is None else RECORD_ID.format(refers_to),
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(wbits=GZIP)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Write a record for every page (page_id, url, html) and return the manifest: path and bytes of each file.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest page_id is stored; the others refer to it. A null html is an empty
    payload. Rows that repeat the largest page_id are all stored. A task that
    is run again writes a file of another name, which no manifest names.
    """
    folder = folder or fresh_folder(pages.sparkSession, "archives")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    kept = (pages.where(F.length("payload") >= least_bytes).groupBy("digest")
            .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").select("digest", "kept"))
    linked = pages.join(kept, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") != F.col("kept"), F.col("kept")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream, size = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                if stream is None:
                    store, place = filesystem(path)
                    store.create_dir(place.rpartition("/")[0], recursive=True)
                    stream = store.open_output_stream(place, compression=None)
                page_id, url, html, refers_to = (v.as_py() for v in row)
                data = record(page_id, url, html, refers_to, date)
                stream.write(data)
                size += len(data)
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    return stored(linked.mapInArrow(run, "path string, bytes long"), "archive-manifest")


def _inflate(stream, at: int) -> Iterator[tuple[bytes, int]]:
    """The content of the gzip member at ``at`` in pieces, each with the member's end as far as it is known (else -1)."""
    member = zlib.decompressobj(GZIP)
    while not member.eof:
        data = stream.read_at(READ_BYTES, at)
        if not data:
            raise EOFError("the archive ends within a record")
        at += len(data)
        piece = member.decompress(data)
        yield piece, at - len(member.unused_data) if member.eof else -1


def _is_record(stream, at: int) -> bool:
    """Whether a gzip member begins here whose content begins like a WARC record."""
    try:
        return zlib.decompressobj(GZIP).decompress(stream.read_at(4096, at), 5) == b"WARC/"
    except zlib.error:
        return False


def _first_record(stream, start: int, end: int) -> int | None:
    """Where the first record begins that starts from ``start`` on and before ``end``."""
    while start < end:
        data = stream.read_at(READ_BYTES, start)
        found = data.find(MAGIC)
        while 0 <= found and start + found < end:
            if _is_record(stream, start + found):
                return start + found
            found = data.find(MAGIC, found + 1)
        start += max(len(data) - len(MAGIC) + 1, 1)
    return None


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def records(stream, start: int, end: int) -> Iterator[dict]:
    """The records that start within a range of bytes."""
    at = _first_record(stream, start, end)
    while at is not None and at < end:
        pieces = list(_inflate(stream, at))
        at = pieces[-1][1]
        head, _, rest = b"".join(piece for piece, _ in pieces).partition(b"\r\n\r\n")
        fields = _fields(head)
        block = rest[:int(fields.get("content-length", 0))]
        length, digest, payload = len(block), fields.get("warc-payload-digest", "").removeprefix("sha1:"), block
        if fields.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
            length = int(_fields(http).get("content-length", len(payload)))
        kind = fields.get("warc-type")
        if kind == "revisit":
            payload = None
        else:
            length, digest = len(payload), sha1_base32(payload)
        yield {"record_id": fields.get("warc-record-id"), "record_type": kind, "target_uri": fields.get("warc-target-uri"),
               "refers_to": fields.get("warc-refers-to"), "payload_digest": digest, "payload_bytes": length, "payload": payload}
        if not _is_record(stream, at):  # padding, or the file's end
            at = _first_record(stream, at, end)


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of gzip-compressed WARC files (path, bytes), of a revisit without the payload.

    The digest of a stored payload is that of the bytes read; a revisit has the
    digest and length that its record states.
    """
    ranges = stored(files.where("bytes > 0").select("path", "bytes", F.explode(F.expr(
        f"sequence(0, bytes - 1, {split_bytes})")).alias("start")), "archive-ranges")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, place = filesystem(row["path"])
                with store.open_input_file(place) as stream:
                    held, size = [], 0
                    for found in records(stream, row["start"], min(row["start"] + split_bytes, row["bytes"])):
                        held.append(found)
                        size += len(found["payload"] or b"")
                        if size > 4 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(held, RECORD_SCHEMA)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, RECORD_SCHEMA)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(run, RECORD_COLUMNS)
