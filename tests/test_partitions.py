"""Several feed partitions give the counts of one, and the database merge is one statement."""

import os
import random
from datetime import datetime, timezone

import pytest

from gridflow.plans import streams
from gridflow.sources.streams import read_folder_stream
from gridflow.sources.travellers_table import merge_statement
from tests.streams import line_batches

SCHEMA = "record_id long, feed_partition int, received_at timestamp, line string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("files", [1, 2])
def test_three_partitions_count_as_one(spark, scratch, files):
    # Invented lines received a second apart, some of them dated too late to count.
    rng = random.Random(files)
    lines = [f"b,{900 + i - rng.choice([0, 0, 0, 4])},{rng.randrange(3)},0" for i in range(60)]
    whole, src, work = (os.path.join(scratch, name) for name in ("whole", "in", "w"))
    line_batches(whole, [lines])
    want = streams.publish_square_counts_job(spark, whole, 3)
    # The partitions are read one ahead of the other.
    dealt = [[(i, p, datetime.fromtimestamp(1 + i, tz=timezone.utc), line) for i, line in enumerate(lines) if i * 7 % 3 == p]
             for p in range(3)]
    parts = [dealt[0], dealt[1][:5], dealt[2][:12], dealt[1][5:], dealt[2][12:]]
    for number, part in enumerate(parts):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(os.path.join(src, str(number)))
    feed = read_folder_stream(spark, f"{src}/*", SCHEMA, max_files_per_trigger=files)
    streams.count_partitions(feed, 3, work)
    assert rows(spark.read.parquet(f"{work}/records").drop("epoch")) == rows(want)
    early = spark.read.parquet(f"{work}/order/ordered/epoch=0")
    assert files == 2 or early.count() == 0  # the first file holds one partition only


def test_merge_statement():
    assert merge_statement("t", "t_staging") == (
        "MERGE INTO t t USING t_staging s ON t.bee_id = s.bee_id WHEN NOT MATCHED THEN "
        "INSERT (bee_id, square_count) VALUES (s.bee_id, s.square_count)")
