import gzip
import io

import pyarrow as pa
from pyspark.sql import functions as F

from gridflow.llm import warc

PAGES = "page_id long, url string, html string, extra string"


def test_round_trip_with_small_splits(spark):
    long = "".join(chr(97 + i * i % 26) + str(i) for i in range(60_000))
    rows = [(1, "http://a/", "<p>é</p>"), (2, None, None), (3, "http://b/\r\nX: y", ""), (4, "u", "same"), (5, "u", "same"),
            (6, "u", "same"), (7, "WARC/1.1\r\n\r\n", "WARC/1.1\r\n\r\nWARC-Type: x"), (8, "l", long)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], PAGES).repartition(2)
    files = warc.write_archives(pages)
    for split in (1000, 1 << 25):
        found = {r.record_id: r for r in warc.read_archives(files, split).collect()}
        assert len(found) == len(rows)
        for page_id, url, html in rows:
            r, payload = found[f"<urn:page:{page_id}>"], (html or "").encode()
            refers_to = {4: 6, 5: 6, 2: 3}.get(page_id)
            assert r.record_type == ("revisit" if refers_to else "response")
            assert r.refers_to == (refers_to and f"<urn:page:{refers_to}>")
            assert r.payload_bytes == len(payload) and r.payload_digest == warc.sha1_base32(payload)
            assert r.payload == (None if refers_to else payload)
            assert r.target_uri == (url and url.replace("\r\n", "%0D%0A"))


def test_small_payloads_are_stored_each(spark):
    pages = spark.createDataFrame([(1, "u", "abc", ""), (2, "u", "abc", ""), (3, "u", "abcd", ""), (4, "u", "abcd", "")], PAGES)
    found = warc.read_archives(warc.write_archives(pages, least_bytes=4))
    assert {r.record_id: r.record_type for r in found.collect()} == {
        "<urn:page:1>": "response", "<urn:page:2>": "response", "<urn:page:3>": "revisit", "<urn:page:4>": "response"}


def test_every_split_owns_the_records_that_start_in_it():
    # Made up: the second member isn't a record, and a gzip magic stands in its stored content.
    parts = [warc.record(i, "u", bytes([i]) * i, None, "2026-01-01T00:00:00Z") for i in range(5)]
    data = b"".join([*parts[:2], gzip.compress(b"\x1f\x8b\x08 no record", 0), *parts[2:]])

    class Stream:
        def read_at(self, count, at):
            return io.BytesIO(data[at:at + count]).read()

    for cut in range(0, len(data) + 1, 7):
        found = [*warc.records(Stream(), 0, cut), *warc.records(Stream(), cut, len(data))]
        assert [r["payload"] for r in found] == [bytes([i]) * i for i in range(5)]


def test_archives_are_plain_gzip(spark):
    files = warc.write_archives(spark.createDataFrame([(1, "u", "abc", ""), (2, "v", "d", "")], PAGES).coalesce(1))
    store, path = warc.filesystem(files.first().path)
    with store.open_input_stream(path, compression=None) as stream:
        text = gzip.decompress(stream.read()).decode()
    assert text.count("WARC/1.1\r\n") == 2 and "\r\n\r\nabc\r\n\r\n" in text


def test_empty_table_and_repeated_rows(spark):
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], PAGES))).count() == 0
    twice = spark.createDataFrame([(1, "u", "a", "")] * 2 + [(None, "u", "b", "")], PAGES)
    found = warc.read_archives(warc.write_archives(twice)).groupBy("record_type").agg(F.count("*").alias("n")).collect()
    assert [(r.record_type, r.n) for r in found] == [("response", 3)]
    assert pa.types.is_binary(warc.RECORD_SCHEMA.field("payload").type)
