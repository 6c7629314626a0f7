"""Jobs on live feeds: windows closed by the clock, travellers published and saved once."""

import os
import time
from datetime import datetime, timezone
from pathlib import Path

from gridflow.plans import streams
from gridflow.sources.streams import landing_lines_stream
from tests.streams import LINES, _write, line_batches, saved_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def received(folder, number, lines):
    """One file of (second of receipt, line)."""
    _write(folder, "landing_lines", number, LINES, [
        (100 * number + n, datetime.fromtimestamp(at, tz=timezone.utc), None, line) for n, (at, line) in enumerate(lines)])


BATCHES = [[(900, "a,900,0,0"), (901, "b,905,1,0"), (902, "a,902,0,0")], [(902, "a,901,0,0"), (902, "bad")],
           [(904, "a,902,0,0"), (905, "b,905,1,0"), (911, None)], [(912, "c,999,0,0")]]


def test_windows_count_what_is_received_before_they_end(spark, scratch):
    src, whole, work = os.path.join(scratch, "in"), os.path.join(scratch, "whole"), os.path.join(scratch, "w")
    for number, batch in enumerate(BATCHES):
        received(whole, number, batch)
        received(src, number, batch)
        got = streams.live_square_counts_job(spark, src, 3, work=work)
    assert got.count() == 500
    assert rows(got.where("record_value <> '0'")) == [(900, "0", "3"), (903, "1", "2")]
    assert rows(got) == rows(streams.live_square_counts_job(spark, whole, 3))
    assert rows(got) == rows(streams.live_square_counts_job(spark, whole, 3, max_files_per_trigger=1))
    running = spark.read.parquet(os.path.join(work, "running")).where("record_value <> '0'")
    assert rows(running.select("epoch", "window_start", "record_value")) == [(0, 900, "2"), (1, 900, "3")]


def test_landings_delivered_late_correct_published_counts(spark, scratch):
    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "w")
    received(src, 0, [(900, "a,900,0,0"), (906, "a,906,0,0")])
    received(src, 1, [(901, "b,901,7,0"), (902, "b,902,0,0"), (903, "late,902,0,0")])
    got = streams.live_square_counts_job(spark, src, 3, work=work, max_files_per_trigger=1)
    assert rows(got.where("record_value <> '0'")) == [(900, "0", "2"), (900, "7", "1"), (906, "0", "1")]
    records = spark.read.parquet(os.path.join(work, "records")).where("record_key = '0' and window_start = 900")
    assert rows(records.select("epoch", "record_value")) == [(0, "1"), (1, "2")]


# Second of receipt and invented line; the third feed partition lags far behind.
PARTITIONS = [[(900, "a,900,0,0"), (905, "a,899,1,0"), (920, "a,919,0,0"), (4000, "a,4000,0,0")],
              [(901, "b,900,0,0"), (904, "b,901,0,0"), (911, "b,900,0,0"), (950, None)],
              [(899, "c,899,1,0"), (902, "c,902,0,0"), (910, "c,902,0,0"), (912, "c,950,3,0"), (915, "x"), (914, "c,903,2,0")]]


def test_revised_counts_do_not_depend_on_batches_or_partitions(spark, scratch):
    src, whole = os.path.join(scratch, "in"), os.path.join(scratch, "whole")
    for number, lines in enumerate(PARTITIONS):
        received(src, number, lines)
    received(whole, 0, sum(PARTITIONS, []))
    want = {}
    for at, line in sum(PARTITIONS, []):
        if line and "," in line:
            _, ts, x, _ = line.split(",")
            window = int(ts) // 3 * 3
            if at < window + 3 + 10:
                first, final = want.get((window, int(x)), (0, 0))
                want[window, int(x)] = first + (at < window + 3), final + 1
    work = os.path.join(scratch, "w")
    for files in (None, 1):
        got = streams.revise_square_counts_job(spark, src, 3, 10, work=f"{work}{files}", max_files_per_trigger=files)
        assert rows(got.where("final_count > 0")) == sorted((*k, *v) for k, v in want.items())
        assert rows(got) == rows(streams.revise_square_counts_job(spark, whole, 3, 10))
    # The state of batches that no restart can need is gone.
    assert len(list(Path(f"{work}1", "state", "counts").glob("epoch=*"))) == 2


def test_a_quiet_feed_closes_its_windows(spark, scratch):
    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "w")
    now = int(time.time())
    received(src, 0, [(now, f"a,{now + 2},4,0")])
    query = streams.count_live(landing_lines_stream(spark, src), work, 5)
    try:
        # Nothing arrives any more; wait for two more batches after the window's end.
        while time.time() < now + 8:
            time.sleep(0.5)
        batch, deadline = query.lastProgress["batchId"] if query.lastProgress else 0, time.time() + 60
        while query.isActive and time.time() < deadline and (query.lastProgress or {"batchId": 0})["batchId"] < batch + 2:
            time.sleep(0.5)
        assert query.exception() is None
    finally:
        query.stop()
    done = [str(path.parent) for path in Path(work, "records").glob("epoch=*/_SUCCESS")]
    published = spark.read.parquet(*done)
    assert rows(published.where("record_value <> '0'")) == [((now + 2) // 5 * 5, "4", "1", 1)]
    assert published.count() == published.select("window_start", "record_key").distinct().count()


def test_travellers_are_published_and_saved_once(spark, scratch):
    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "w")
    saved_table(src, [(10, "s", 9), (11, "s", 9)])
    batches = [["a,1,0,0", "a,2,1,0", ",1,0,0", ",1,1,0", ",1,2,0", "s,1,0,0", "s,1,1,0", "s,1,2,0"],
               ["a,3,1,0", "bad", "a,7201,2,0", "b,1,0,0"], ["a,4,3,0", "b,2,0,1", "b,3601,0,2"]]
    following = 1
    for number, batch in enumerate(batches):
        following = line_batches(src, [batch], start=number, first_id=following)
        table = streams.track_travellers_job(spark, src, 2, work=work)
        hours = streams.traveller_detections_per_hour_stream_job(spark, src, 2, work=os.path.join(scratch, "h"))
    assert rows(table.select("bee_id", "square_count")) == [("a", 3), ("b", 3), ("s", 9), ("s", 9)]
    assert table.select("id").distinct().count() == 4
    published = spark.read.parquet(os.path.join(work, "records"))
    assert rows(published.select("record_key")) == [("",), ("a",), ("b",), ("s",)]
    assert rows(hours) == [(0, 2), (3600, 1), (7200, 1)]
