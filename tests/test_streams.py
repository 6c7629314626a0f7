"""Streams fed one file per micro-batch; results must follow the live-counter rules exactly."""

import os

from pyspark.sql import functions as F

from gridflow.plans import batch, streams
from gridflow.sources.tables import read_table
from tests.streams import count_of, landing_batches, line_batches, record_batches, records_table, saved_table


def _grid(rows):
    out = {}
    for r in rows:
        out.setdefault(r["window_start"], {})[r["square_id"]] = r["landings"]
    return out


def _landings_from_lines(batches):
    """The same batches as archive rows: seq ascends with arrival."""
    seq, out = 0, []
    for lines in batches:
        rows = []
        for line in lines:
            bee, ts, x, y = line.split(",")
            seq += 1
            rows.append((seq, bee, int(ts), float(x), float(y)))
        out.append(rows)
    return out


F1 = [["a,900,0,0", "a,901,0,0", "b,902,1,0"], ["a,903,1,0", "b,904,1,0"], ["a,912,2,0"],
      ["b,901,5,5", "a,913,3,0"], ["c,915,9,9"]]


def test_counts_with_repeat_gap_and_late_row(spark, scratch):
    src = os.path.join(scratch, "in")
    landing_batches(src, _landings_from_lines(F1))
    got = streams.stream_landing_counts_job(spark, src, 3, work=os.path.join(scratch, "w"), max_files_per_trigger=1)
    assert _grid(got.collect()) == {900: {0: 2, 1: 1}, 903: {1: 2}, 912: {2: 1, 3: 1}, 915: {99: 1}}
    late = streams.stream_late_landings_job(spark, src, 3, work=os.path.join(scratch, "l"), max_files_per_trigger=1)
    assert [tuple(r) for r in late.collect()] == [(7, "b", 901, 900, 912)]
    bees = streams.stream_bee_counts_job(spark, src, 3, work=os.path.join(scratch, "b"), max_files_per_trigger=1)
    assert sorted((r["window_start"], r["square_id"], r["bees"]) for r in bees.collect()) == [
        (900, 0, 1), (900, 1, 1), (903, 1, 2), (912, 2, 1), (912, 3, 1), (915, 99, 1)]


def test_published_records_fill_gaps_with_zeros(spark, scratch):
    src = os.path.join(scratch, "in")
    line_batches(src, F1)
    got = streams.publish_square_counts_job(spark, src, 3, work=os.path.join(scratch, "w"), max_files_per_trigger=1)
    rows = got.collect()
    windows = sorted({r["window_start"] for r in rows})
    assert windows == [900, 903, 906, 909, 912, 915]
    assert len(rows) == 600
    nonzero = sorted((r["window_start"], r["record_key"], r["record_value"]) for r in rows if r["record_value"] != "0")
    assert nonzero == [(900, "0", "2"), (900, "1", "1"), (903, "1", "2"), (912, "2", "1"), (912, "3", "1"),
                       (915, "99", "1")]


def test_cut_off_is_exact_per_landing(spark, scratch):
    # Spark's watermark would still count the first late row of the batch after the closing one.
    batches = [["a,900,0,0"], ["a,905,1,0"], ["b,901,2,0"], ["b,902,3,0", "b,903,4,0"], ["c,920,9,9"]]
    src = os.path.join(scratch, "in")
    landing_batches(src, _landings_from_lines(batches))
    got = streams.stream_landing_counts_job(spark, src, 3, work=os.path.join(scratch, "w"), max_files_per_trigger=1)
    assert _grid(got.collect()) == {900: {0: 1}, 903: {1: 1, 4: 1}, 918: {99: 1}}


def test_stream_equals_batch_however_split(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = read_table(spark, folder, "landings").orderBy("seq").collect()
    chunks = [rows[:137], rows[137:500], rows[500:501], rows[501:]]
    src = os.path.join(scratch, "in")
    landing_batches(src, [[tuple(r) for r in c] for c in chunks])
    got = streams.stream_landing_counts_job(spark, src, 3, work=os.path.join(scratch, "w"), max_files_per_trigger=1)
    whole = streams.stream_landing_counts_job(spark, folder, 3, work=os.path.join(scratch, "one"))
    key = ["window_start", "square_id", "landings"]
    assert sorted(tuple(r) for r in got.select(key).collect()) == sorted(tuple(r) for r in whole.select(key).collect())
    late = batch.late_landings_job(spark, folder, 3).groupBy("window_start").count()
    assert late.count() > 0


def test_restart_resumes_without_repeating_windows(spark, scratch):
    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "w")
    rows = _landings_from_lines(F1)
    landing_batches(src, rows[:2])
    streams.stream_landing_counts_job(spark, src, 3, work=work, max_files_per_trigger=1)
    landing_batches(src, rows[2:], start=2)
    got = streams.stream_landing_counts_job(spark, src, 3, work=work, max_files_per_trigger=1)
    # The first run published window 903 at its end; the restart replaces it.
    assert _grid(got.collect()) == {900: {0: 2, 1: 1}, 903: {1: 2}, 912: {2: 1, 3: 1}, 915: {99: 1}}
    assert got.groupBy("window_start", "square_id").count().where("count > 1").count() == 0


def test_anchored_stream_uses_first_arrival(spark, scratch):
    src = os.path.join(scratch, "in")
    landing_batches(src, [[(1, "a", 901, 0.0, 0.0), (2, "a", 902, 0.0, 0.0)], [(3, "a", 904, 0.0, 0.0),
                                                                            (4, "a", 903, 1.0, 0.0)]])
    got = streams.stream_anchored_counts_job(spark, src, 3, work=os.path.join(scratch, "w"), max_files_per_trigger=1)
    # Windows start at 901 and 904; the landing at 903 arrives after 904 has opened, so it is late.
    assert _grid(got.collect()) == {901: {0: 2}, 904: {0: 1}}


def test_travellers_once_across_threshold_jump_and_restart(spark, scratch):
    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "w")
    nxt = line_batches(src, [["a,900,0,0", "a,901,1,0"], ["a,902,2,0", "a,903,3,0", "b,903,0,0", "b,904,1,0"]])
    first = streams.publish_travellers_job(spark, src, 2, work=work, max_files_per_trigger=1)
    assert [(r["record_key"], bytes(r["record_value"]), r["detected_record_id"]) for r in first.collect()] == [
        ("a", count_of(3), 3)]
    line_batches(src, [["a,905,2,0", "b,906,1,0", "b,907,2,0"]], start=2, first_id=nxt)
    again = streams.publish_travellers_job(spark, src, 2, work=work, max_files_per_trigger=1)
    assert sorted((r["record_key"], r["detected_record_id"]) for r in again.collect()) == [("a", 3), ("b", 9)]


def test_visited_sets_publish_changes_only(spark, scratch):
    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "w")
    landing_batches(src, [[(1, "a", 1, 0.5, 0.5), (2, "a", 2, 1.5, 0.5)], [(3, "a", 3, 0.5, 0.5)],
                          [(4, "b", 4, 0.5, 0.5), (5, "a", 5, 2.5, 0.5), (5, "a", 5, 2.5, 0.5)]])
    got = streams.stream_visited_squares_job(spark, src, work=work, max_files_per_trigger=1)
    assert sorted((r["bee_id"], list(r["squares"]), r["square_count"]) for r in got.collect()) == [
        ("a", [0, 1, 2], 3), ("b", [0], 1)]
    published = spark.read.parquet(os.path.join(work, "updates"))
    assert sorted(r["epoch"] for r in published.where(F.col("bee_id") == "a").collect()) == [0, 2]
    over = streams.stream_over_threshold_job(spark, src, 2, work=os.path.join(scratch, "o"), max_files_per_trigger=1)
    assert [tuple(r) for r in over.collect()] == [("a", 3)]


def test_save_inserts_each_bee_once_and_replays_nothing(spark, scratch):
    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "w")
    saved_table(src, [(10, "s", 3), (11, "s", 5)])
    record_batches(src, [[(1, "a", count_of(3)), (2, "b", count_of(4)), (3, "a", count_of(5)), (4, "", count_of(3)),
                          (5, None, count_of(3)), (6, "c", None), (7, "s", count_of(9))],
                         [(8, "b", count_of(7)), (9, "d", count_of(3))]])
    got = streams.save_travellers_job(spark, src, work=work, max_files_per_trigger=1)
    rows = got.collect()
    assert sorted((r["bee_id"], r["square_count"]) for r in rows) == [("a", 3), ("b", 4), ("d", 3), ("s", 3), ("s", 5)]
    assert {r["id"] for r in rows if r["bee_id"] == "s"} == {10, 11}
    assert len({r["id"] for r in rows}) == len(rows)
    # Replaying the last batch into the same table changes nothing.
    from gridflow.sources.travellers_table import FolderTravellersTable
    from gridflow.operators.records import saveable_travellers
    table = FolderTravellersTable(spark, os.path.join(work, "travellers"))
    replay = spark.read.parquet(os.path.join(src, "traveller_records-0001.parquet"))
    table.insert_new(saveable_travellers(replay))
    assert sorted(tuple(r) for r in table.read().collect()) == sorted(tuple(r) for r in rows)


def test_replace_keeps_duplicates_and_drops_old_rows(spark, scratch):
    src = os.path.join(scratch, "in")
    saved_table(src, [(10, "old", 3)])
    records_table(src, [(1, "a", count_of(3)), (2, "b", count_of(4)), (3, "a", count_of(5)), (4, "", count_of(3)),
                        (5, None, count_of(3)), (6, "c", None)])
    from gridflow.plans import outputs
    got = outputs.replace_saved_travellers_job(spark, src, work=os.path.join(scratch, "w"))
    rows = got.collect()
    assert sorted((r["bee_id"], r["square_count"]) for r in rows) == [("a", 3), ("a", 5), ("b", 4)]
    assert len({r["id"] for r in rows}) == 3


def test_ingest_splits_lines_exactly_once(spark, scratch):
    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "w")
    nxt = line_batches(src, [["a,900,0,0", "bad"], ["a,901,1,1,,", None]])
    streams.ingest_landings_job(spark, src, work=work, max_files_per_trigger=1)
    line_batches(src, [["a,9x,1,1", "b,902,9,9"]], start=2, first_id=nxt)
    typed = streams.ingest_landings_job(spark, src, work=work, max_files_per_trigger=1)
    assert sorted(tuple(r) for r in typed.collect()) == [(1, "a", 900, 0, 0, 0), (3, "a", 901, 1, 1, 11),
                                                        (6, "b", 902, 9, 9, 99)]
    quarantine = spark.read.parquet(os.path.join(work, "quarantine"))
    assert sorted((r["record_id"], r["reason"]) for r in quarantine.collect()) == [
        (2, "field_count"), (4, "field_count"), (5, "not_integer")]


def test_running_snapshots_stay_within_window_counts(spark, scratch):
    folder, work = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), os.path.join(scratch, "w")
    snaps = streams.stream_running_counts_job(spark, folder, 3, work=work)
    assert snaps.select("published_batch").distinct().count() == 8
    assert snaps.groupBy("window_start").agg(F.count("*").alias("n")).where("n % 100 <> 0").count() == 0
    want = batch.landing_counts_job(spark, folder, 3)
    grown = snaps.where("landings_so_far > 0").join(want, ["window_start", "square_id"], "left")
    assert grown.count() > 0 and grown.where("landings is null or landings_so_far > landings").count() == 0


def _split_table(src_folder, name, order, out_folder, cuts):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    bounds = [0] + [int(c * table.num_rows) for c in cuts] + [table.num_rows]
    os.makedirs(out_folder, exist_ok=True)
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        pq.write_table(table.slice(lo, hi - lo), os.path.join(out_folder, f"{name}-{i:04d}.parquet"))
        import time
        time.sleep(0.05)


def test_window_counter_replayed_batch_changes_nothing(spark, scratch):
    from gridflow.sources.sinks import FolderSink
    from gridflow.streaming.window_counter import WindowCounter
    schema = "seq bigint, bee_id string, ts bigint, square_id int"
    b0 = spark.createDataFrame([(1, "a", 900, 0), (2, "a", 901, 0), (3, "b", 902, 1)], schema)
    b1 = spark.createDataFrame([(4, "a", 903, 1), (5, "b", 901, 5), (6, "c", 909, 9)], schema)
    work = os.path.join(scratch, "w")
    counter = WindowCounter(spark, f"{work}/state", FolderSink(f"{work}/out"), 3, dense=True,
                            late_sink=FolderSink(f"{work}/late"))
    counter.process(b0, 0)
    counter.process(b1, 1)
    first = sorted(tuple(r) for r in counter.results().collect())
    counter.process(b1, 1)  # the same batch again, as after a failure before its commit
    assert sorted(tuple(r) for r in counter.results().collect()) == first
    late = spark.read.parquet(f"{work}/late").collect()
    assert [(r["seq"], r["open_window_start"]) for r in late] == [(5, 903)]
    # Window 909 opened in batch 1, so 900 to 906 are closed and published (906 as zeros).
    assert {r[0] for r in first} == {900, 903, 906}
    counter.finish()
    done = counter.results()
    assert sorted({r["window_start"] for r in done.collect()}) == [900, 903, 906, 909]
    assert done.count() == 400


def test_stream_summary_side_by_side_with_gaps(spark, scratch):
    src = os.path.join(scratch, "in")
    landing_batches(src, _landings_from_lines(F1))
    got = streams.stream_window_square_summary_job(spark, src, 3, work=os.path.join(scratch, "w"),
                                                   max_files_per_trigger=1).collect()
    assert len(got) == 600
    nonzero = sorted((r["window_start"], r["square_id"], r["landings"], r["bees"]) for r in got if r["landings"])
    assert nonzero == [(900, 0, 2, 1), (900, 1, 1, 1), (903, 1, 2, 2), (912, 2, 1, 1), (912, 3, 1, 1),
                       (915, 99, 1, 1)]
