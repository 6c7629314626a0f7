"""Topics that deliver records again are read as if each came once."""

import os

from gridflow.plans import streams
from gridflow.sources.sinks import FolderSink
from gridflow.sources.streams import read_folder_stream
from gridflow.streaming.once import first_per_key
from tests.streams import count_of, record_batches


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_travellers_delivered_again_are_passed_on_once(spark, scratch):
    # Made-up records; each file is read after a restart, and the third repeats the first.
    first = [(1, "a", count_of(3)), (2, "", count_of(3)), (3, "b", b"xy"), (4, "a", count_of(9)), (5, None, count_of(3))]
    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "w")
    for number, batch in enumerate([first, [(6, "A", count_of(4)), (7, "b", count_of(-5)), (8, "a", count_of(3))], first]):
        record_batches(src, [batch], start=number)
        got = streams.read_travellers_once_job(spark, src, work=work)
        assert got.count() == got.select("bee_id").distinct().count()
    assert rows(got) == [("A", 4, 6), ("a", 3, 1), ("b", -5, 7)]


def test_count_records_are_told_apart_by_window_key_and_value(spark, scratch):
    src, schema = os.path.join(scratch, "in"), "offset long, window_start long, record_key string, record_value string"
    published = [(1, 900, "0", "2"), (2, 900, "1", "1"), (3, 900, "0", "2"), (4, 903, "0", "2"), (5, 900, "0", "3")]
    for number in range(2):  # the whole batch is published twice
        spark.createDataFrame([(o + 10 * number, *r) for o, *r in published], schema).write.parquet(os.path.join(src, str(number)))
    sink = FolderSink(os.path.join(scratch, "out"))
    stream = read_folder_stream(spark, f"{src}/*", schema, max_files_per_trigger=1)
    streams.run_until_done(first_per_key(stream, ["window_start", "record_key", "record_value"], "offset"), sink.write,
                           os.path.join(scratch, "checkpoint"))
    assert rows(sink.read(spark).select("window_start", "record_key", "record_value")) == [
        (900, "0", "2"), (900, "0", "3"), (900, "1", "1"), (903, "0", "2")]
