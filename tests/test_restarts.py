"""Stopping and resuming a stream gives what one uninterrupted run gives."""

import os

import pytest

from gridflow.plans import outputs, streams
from gridflow.sources.tables import read_table
from gridflow.sources.travellers_table import FolderTravellersTable
from tests.streams import count_of, landing_batches, line_batches, record_batches, records_table, saved_table

# Window 900 is open when the first and second file end; the landing at 900 in the last file is late.
LANDINGS = [[(1, "a", 900, 0.5, 0.5)], [(2, "b", 901, 0.5, 0.5)], [(3, "a", 902, 1.5, 0.5), (4, "a", 909, 1.5, 0.5)],
            [(5, "a", 910, 1.5, 0.5), (6, "b", 900, 0.5, 0.5), (7, "c", 915, 9.5, 9.5)]]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job", [streams.stream_landing_counts_job, streams.stream_late_landings_job,
                                 streams.stream_window_square_summary_job])
def test_stops_within_windows_change_nothing(spark, scratch, job):
    src, whole = os.path.join(scratch, "in"), os.path.join(scratch, "whole")
    landing_batches(whole, LANDINGS)
    for number, batch in enumerate(LANDINGS):
        landing_batches(src, [batch], start=number)
        got = job(spark, src, 3, work=os.path.join(scratch, "w"))
    assert rows(got) == rows(job(spark, whole, 3, work=os.path.join(scratch, "one")))


def test_published_records_survive_stops_and_batches_without_usable_lines(spark, scratch):
    src, whole, following = os.path.join(scratch, "in"), os.path.join(scratch, "whole"), 1
    batches = [["a,900,0,0"], ["bad"], ["b,901,0,0"], ["a,909,1,1"]]
    line_batches(whole, batches)
    for number, batch in enumerate(batches):
        following = line_batches(src, [batch], start=number, first_id=following)
        got = streams.publish_square_counts_job(spark, src, 3, work=os.path.join(scratch, "w"))
    assert rows(got) == rows(streams.publish_square_counts_job(spark, whole, 3, work=os.path.join(scratch, "one")))
    # The sink alone holds every window.
    assert spark.read.parquet(os.path.join(scratch, "w", "records")).count() == got.count() == 400


def test_files_out_of_order_stop_the_count(spark, scratch):
    src = os.path.join(scratch, "in")
    landing_batches(src, [LANDINGS[3], LANDINGS[0]])
    with pytest.raises(Exception, match="order the files"):
        streams.stream_landing_counts_job(spark, src, 3, work=os.path.join(scratch, "w"), max_files_per_trigger=1)
    assert streams.stream_landing_counts_job(spark, src, 3, work=os.path.join(scratch, "o")).count() > 0


@pytest.mark.parametrize("table, job", [
    ("landings", streams.stream_landing_counts_job), ("landings", streams.stream_visited_squares_job),
    ("landing_lines", streams.publish_travellers_job), ("traveller_records", streams.save_travellers_job)])
def test_tables_in_part_files_are_read_like_single_files(spark, data_root, scratch, table, job):
    folder, parts = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "parts")
    for name in {table, "saved_travellers"}:
        read_table(spark, folder, name).repartition(3).write.parquet(os.path.join(parts, f"{name}.parquet"))
    got, want = job(spark, parts), job(spark, folder)
    columns = [c for c in want.columns if c != "id"]
    assert rows(got.select(columns)) == rows(want.select(columns)) != []


def test_replayed_records_leave_saved_travellers_alone(spark, scratch):
    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "w")
    saved_table(src, [(10, "s", 3)])
    record_batches(src, [[(1, "a", count_of(3)), (2, "b", count_of(4)), (3, "c", count_of(5))]])
    saved = rows(streams.save_travellers_job(spark, src, work=work))
    again = os.path.join(scratch, "again")
    record_batches(again, [[(2, "b", count_of(4))]])
    from gridflow.plans.streams import run_until_done
    from gridflow.sources.streams import traveller_records_stream
    from gridflow.streaming.save import TravellerSaver
    table = FolderTravellersTable(spark, os.path.join(work, "travellers"))
    run_until_done(traveller_records_stream(spark, again), TravellerSaver(table).process, os.path.join(scratch, "new"))
    assert rows(table.read()) == saved


def test_an_empty_batch_empties_the_table(spark, scratch):
    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "w")
    saved_table(src, [(10, "old", 3)])
    records_table(src, [(1, "", count_of(3)), (2, "a", None)])
    assert outputs.replace_saved_travellers_job(spark, src, work=work).count() == 0
    table = FolderTravellersTable(spark, os.path.join(work, "travellers"))
    table.insert_new(spark.createDataFrame([(1, "b", 4)], "record_id bigint, bee_id string, square_count bigint"))
    assert [(r.bee_id, r.square_count) for r in table.read().collect()] == [("b", 4)]
