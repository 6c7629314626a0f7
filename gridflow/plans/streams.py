"""Streaming jobs, run over a data folder until its input is used up.

Each job reads its table from ``folder`` as a file stream, runs the
streaming pipeline with ``trigger(availableNow=True)`` and a checkpoint in
``work`` (by default a fresh folder under ``spark.checkpoint.dir``), then
returns what the pipeline published, read back from its sink. Running a job
again with the same ``work`` resumes from the checkpoint; only new input is
processed.

On a live feed, such as a Kafka stream of :mod:`gridflow.sources.streams`,
:func:`count_live`, :func:`track_live` and :func:`run_live` keep the same
pipelines running until they are stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from gridflow.config import DEFAULT_GRID, DEFAULT_K, DEFAULT_WINDOW_SECONDS, GridSpec, fresh_folder
from gridflow.operators.landings import usable_landings
from gridflow.operators.lines import accepted_lines
from gridflow.operators.records import saveable_travellers
from gridflow.sources.replay import write_in_order
from gridflow.sources.sinks import FolderSink, latest_per_key
from gridflow.sources.streams import landing_lines_stream, landings_stream, traveller_records_stream
from gridflow.sources.tables import read_landings, read_saved_travellers
from gridflow.sources.travellers_table import FolderTravellersTable
from gridflow.streaming.bee_state import detect_travellers_stream, visited_squares_stream
from gridflow.streaming.hourly import HourlyDetections
from gridflow.streaming.ingest import LineIngest
from gridflow.streaming.live_counts import LiveCounter, with_clock
from gridflow.streaming.once import first_per_key
from gridflow.streaming.partitions import ArrivalOrder
from gridflow.streaming.save import TravellerSaver, TravellerTracker, traveller_records
from gridflow.streaming.window_counter import BEES, LANDINGS, SUMMARY, WindowCounter


def run_until_done(stream: DataFrame, process, checkpoint: str, mode: str = "append") -> None:
    """Run ``process`` as ``foreachBatch`` over all input available now, then stop."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_live(stream: DataFrame, process, checkpoint: str, every: str = "1 second") -> StreamingQuery:
    """Run ``process`` as ``foreachBatch`` on a live feed until the returned query is stopped."""
    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).start())


def _work(spark: SparkSession, work: str | None, label: str) -> str:
    return (work or fresh_folder(spark, label)).rstrip("/")


# ------------------------------------------------------------ window counts

def _archive_counter(spark: SparkSession, folder: str, work: str, label: str, *,
                     window_seconds: int, origin: int | None, measure: str, grid: GridSpec,
                     late: bool = False, max_files_per_trigger: int | None = None,
                     lateness_seconds: int = 0) -> WindowCounter:
    source = landings_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    counter = WindowCounter(
        spark, f"{work}/state", FolderSink(f"{work}/counts"), window_seconds, origin=origin,
        measure=measure, late_sink=FolderSink(f"{work}/late") if late else None,
        order_col="seq", drop_replays=True, grid=grid, lateness_seconds=lateness_seconds)
    run_until_done(usable_landings(source, grid, dedupe=False), counter.process, f"{work}/checkpoint")
    counter.finish()
    return counter


def _travellers_table(spark: SparkSession, folder: str, work: str) -> FolderTravellersTable:
    """The travellers table in ``work``, which starts as the one in ``folder``."""
    table = FolderTravellersTable(spark, f"{work}/travellers")
    if not table.exists():
        table.create(read_saved_travellers(spark, folder))
    return table


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def stream_landing_counts_job(spark: SparkSession, folder: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                              grid: GridSpec = DEFAULT_GRID, work: str | None = None,
                              max_files_per_trigger: int | None = None, lateness_seconds: int = 0) -> DataFrame:
    """Archive as a stream: landings per square per window, late ones dropped, each window once.

    A window takes landings for ``lateness_seconds`` after its end, by their times.
    """
    work = _work(spark, work, "stream-landing-counts")
    counter = _archive_counter(spark, folder, work, "counts", window_seconds=window_seconds, origin=0,
                               measure=LANDINGS, grid=grid, max_files_per_trigger=max_files_per_trigger,
                               lateness_seconds=lateness_seconds)
    return counter.results() or _empty(
        spark, "window_start bigint, window_end bigint, square_id int, landings bigint")


def stream_bee_counts_job(spark: SparkSession, folder: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                          grid: GridSpec = DEFAULT_GRID, work: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive as a stream: distinct bees per square per window, late ones dropped."""
    work = _work(spark, work, "stream-bee-counts")
    counter = _archive_counter(spark, folder, work, "counts", window_seconds=window_seconds, origin=0,
                               measure=BEES, grid=grid, max_files_per_trigger=max_files_per_trigger)
    return counter.results() or _empty(
        spark, "window_start bigint, window_end bigint, square_id int, bees bigint")


def stream_anchored_counts_job(spark: SparkSession, folder: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                               origin: int | None = None, grid: GridSpec = DEFAULT_GRID,
                               work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive as a stream: landings per square in windows aligned to ``origin``
    (default: the ts of the first arrival)."""
    work = _work(spark, work, "stream-anchored-counts")
    counter = _archive_counter(spark, folder, work, "counts", window_seconds=window_seconds, origin=origin,
                               measure=LANDINGS, grid=grid, max_files_per_trigger=max_files_per_trigger)
    return counter.results() or _empty(
        spark, "window_start bigint, window_end bigint, square_id int, landings bigint")


def stream_late_landings_job(spark: SparkSession, folder: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                             grid: GridSpec = DEFAULT_GRID, work: str | None = None,
                             max_files_per_trigger: int | None = None, lateness_seconds: int = 0) -> DataFrame:
    """Archive as a stream: the landings a live counter drops, routed to a side output."""
    work = _work(spark, work, "stream-late-landings")
    _archive_counter(spark, folder, work, "counts", window_seconds=window_seconds, origin=0,
                     measure=LANDINGS, grid=grid, late=True, max_files_per_trigger=max_files_per_trigger,
                     lateness_seconds=lateness_seconds)
    late = FolderSink(f"{work}/late").read(spark)
    if late is None:
        return _empty(spark, "seq bigint, bee_id string, ts bigint, window_start bigint, open_window_start bigint")
    return late.drop("epoch")


def stream_window_square_summary_job(spark: SparkSession, folder: str,
                                     window_seconds: int = DEFAULT_WINDOW_SECONDS, grid: GridSpec = DEFAULT_GRID,
                                     work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive as a stream: landings and distinct bees for every square of every window,
    first to last, empty windows as zeros, each window published once when it closes."""
    work = _work(spark, work, "stream-window-square-summary")
    source = landings_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    counter = WindowCounter(spark, f"{work}/state", FolderSink(f"{work}/summary"), window_seconds, origin=0,
                            measure=SUMMARY, dense=True, order_col="seq", drop_replays=True, grid=grid)
    run_until_done(usable_landings(source, grid, dedupe=False), counter.process, f"{work}/checkpoint")
    counter.finish()
    return counter.results() or _empty(
        spark, "window_start bigint, window_end bigint, square_id int, landings bigint, bees bigint")


def _line_counter(spark: SparkSession, folder: str, work: str, measure: str, window_seconds: int,
                  grid: GridSpec, max_files_per_trigger: int | None) -> DataFrame:
    source = landing_lines_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    counter = WindowCounter(
        spark, f"{work}/state", FolderSink(f"{work}/records"), window_seconds, origin=0,
        measure=measure, dense=True, as_records=True, order_col="record_id", drop_replays=False, grid=grid)
    run_until_done(accepted_lines(source, grid), counter.process, f"{work}/checkpoint")
    counter.finish()
    return counter.results() or _empty(spark, "window_start bigint, record_key string, record_value string")


def publish_square_counts_job(spark: SparkSession, folder: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                              grid: GridSpec = DEFAULT_GRID, work: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines as a stream: every square's count of every window as text records, on close."""
    work = _work(spark, work, "publish-square-counts")
    return _line_counter(spark, folder, work, LANDINGS, window_seconds, grid, max_files_per_trigger)


def publish_bee_counts_job(spark: SparkSession, folder: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                           grid: GridSpec = DEFAULT_GRID, work: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines as a stream: every square's distinct-bee count of every window as text records."""
    work = _work(spark, work, "publish-bee-counts")
    return _line_counter(spark, folder, work, BEES, window_seconds, grid, max_files_per_trigger)


def count_partitions(lines: DataFrame, partitions: int, work: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                     grid: GridSpec = DEFAULT_GRID, every: str | None = None,
                     idle_seconds: int = 600) -> StreamingQuery | None:
    """Count a feed of landing lines from several partitions as if it came in one.

    Lines need ``feed_partition``. Count records go to ``work/records`` when a
    later window opens. With ``every``, the returned query runs until it is
    stopped; without it, the input available now is counted to its end.
    """
    spark = lines.sparkSession
    counter = WindowCounter(spark, f"{work}/state", FolderSink(f"{work}/records"), window_seconds, dense=True,
                            as_records=True, order_col="record_id", drop_replays=False, grid=grid)
    order = ArrivalOrder(spark, f"{work}/order", partitions,
                         lambda rows, epoch_id: counter.process(accepted_lines(rows, grid), epoch_id), idle_seconds)
    lines = lines.select("record_id", "feed_partition", "received_at", "line")
    if every:
        return run_live(lines, order.process, f"{work}/checkpoint", every)
    run_until_done(lines, order.process, f"{work}/checkpoint")
    order.finish()
    counter.finish()


def _live_counter(spark: SparkSession, work: str, window_seconds: int, grid: GridSpec,
                  allowance_seconds: int = 0) -> LiveCounter:
    return LiveCounter(spark, f"{work}/state", FolderSink(f"{work}/records"), FolderSink(f"{work}/overdue"),
                       FolderSink(f"{work}/running"), window_seconds, grid, allowance_seconds)


def count_live(lines: DataFrame, work: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
               grid: GridSpec = DEFAULT_GRID, every: str = "1 second", allowance_seconds: int = 0) -> StreamingQuery:
    """Count a live feed of landing lines until the returned query is stopped.

    Each window's records go to ``work/records`` when its time is up, even if
    nothing arrives, and again when a landing changes them that was delivered late
    or received within the allowance; the open window's counts so far go to
    ``work/running`` every second. Starting again with the same ``work`` goes on
    where it stopped.
    """
    counter = _live_counter(lines.sparkSession, work, window_seconds, grid, allowance_seconds)
    return run_live(with_clock(lines), counter.process, f"{work}/checkpoint", every)


def _recorded_counts(spark: SparkSession, folder: str, work: str, window_seconds: int, grid: GridSpec,
                     max_files_per_trigger: int | None, allowance_seconds: int = 0) -> DataFrame:
    """Recorded landing lines counted as :func:`count_live` counts them live."""
    source = landing_lines_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    counter = _live_counter(spark, work, window_seconds, grid, allowance_seconds)
    run_until_done(source, counter.process, f"{work}/checkpoint")
    counter.finish()
    return counter.results() or _empty(spark, "window_start bigint, square_id int, first_count bigint, final_count bigint")


def live_square_counts_job(spark: SparkSession, folder: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                           grid: GridSpec = DEFAULT_GRID, work: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines as a live feed: every square's count of each window, by when lines were received."""
    counts = _recorded_counts(spark, folder, _work(spark, work, "live-square-counts"), window_seconds, grid,
                              max_files_per_trigger)
    return counts.select("window_start", F.col("square_id").cast("string").alias("record_key"),
                         F.col("final_count").cast("string").alias("record_value"))


def revise_square_counts_job(spark: SparkSession, folder: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                             allowance_seconds: int = 300, grid: GridSpec = DEFAULT_GRID, work: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines as a live feed: each square's count at the window's end, and after delayed landings."""
    return _recorded_counts(spark, folder, _work(spark, work, "revise-square-counts"), window_seconds, grid,
                            max_files_per_trigger, allowance_seconds)


# ------------------------------------------------------------ per-bee state

def publish_travellers_job(spark: SparkSession, folder: str, k: int = DEFAULT_K, grid: GridSpec = DEFAULT_GRID,
                           work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines as a stream: each traveller published once as (bee id, K+1 as 8 bytes)."""
    work = _work(spark, work, "publish-travellers")
    source = landing_lines_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    detected = traveller_records(detect_travellers_stream(accepted_lines(source, grid), k, "record_id"))
    sink = FolderSink(f"{work}/travellers")
    run_until_done(detected, sink.write, f"{work}/checkpoint")
    out = sink.read(spark)
    return out.drop("epoch") if out is not None else _empty(
        spark, "record_key string, record_value binary, detected_record_id bigint")


def traveller_detections_per_hour_stream_job(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                                             grid: GridSpec = DEFAULT_GRID, work: str | None = None,
                                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines as a stream: new travellers per hour, republished when an hour's number changes."""
    work = _work(spark, work, "traveller-detections-per-hour")
    source = landing_lines_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    hours = HourlyDetections(spark, f"{work}/state", FolderSink(f"{work}/hours"))
    run_until_done(detect_travellers_stream(accepted_lines(source, grid), k, "record_id"), hours.process,
                   f"{work}/checkpoint")
    out = hours.sink.read(spark)
    if out is None:
        return _empty(spark, "hour_start bigint, new_travellers bigint")
    return latest_per_key(out, "hour_start", ["new_travellers"])


def track_live(lines: DataFrame, table, work: str, k: int = DEFAULT_K, grid: GridSpec = DEFAULT_GRID,
               every: str = "1 second") -> StreamingQuery:
    """Publish travellers of a live feed to ``work/records`` and save them in ``table``, until stopped."""
    tracker = TravellerTracker(FolderSink(f"{work}/records"), table)
    return run_live(detect_travellers_stream(accepted_lines(lines, grid), k, "record_id"), tracker.process,
                    f"{work}/checkpoint", every)


def track_travellers_job(spark: SparkSession, folder: str, k: int = DEFAULT_K, grid: GridSpec = DEFAULT_GRID,
                         work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines as a stream: each traveller published once and saved; returns the travellers table."""
    work = _work(spark, work, "track-travellers")
    table = _travellers_table(spark, folder, work)
    source = landing_lines_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    run_until_done(detect_travellers_stream(accepted_lines(source, grid), k, "record_id"),
                   TravellerTracker(FolderSink(f"{work}/records"), table).process, f"{work}/checkpoint")
    return table.read()


def _visited_job(spark: SparkSession, folder: str, work: str, over_k: int | None, grid: GridSpec,
                 max_files_per_trigger: int | None) -> DataFrame | None:
    source = landings_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    updates = visited_squares_stream(usable_landings(source, grid, dedupe=False), over_k)
    sink = FolderSink(f"{work}/updates")
    run_until_done(updates, sink.write, f"{work}/checkpoint", "update")
    return sink.read(spark)


def stream_visited_squares_job(spark: SparkSession, folder: str, grid: GridSpec = DEFAULT_GRID,
                               work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive as a stream: each bee's visited set, republished when it grows; latest value per bee."""
    work = _work(spark, work, "stream-visited-squares")
    out = _visited_job(spark, folder, work, None, grid, max_files_per_trigger)
    if out is None:
        return _empty(spark, "bee_id string, squares array<int>, square_count bigint")
    return latest_per_key(out, "bee_id", ["squares", "square_count"])


def stream_square_counts_job(spark: SparkSession, folder: str, grid: GridSpec = DEFAULT_GRID,
                             work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive as a stream: each bee's distinct-square count, republished when it changes."""
    work = _work(spark, work, "stream-square-counts")
    out = _visited_job(spark, folder, work, None, grid, max_files_per_trigger)
    if out is None:
        return _empty(spark, "bee_id string, square_count bigint")
    return latest_per_key(out, "bee_id", ["square_count"])


def stream_over_threshold_job(spark: SparkSession, folder: str, k: int = DEFAULT_K, grid: GridSpec = DEFAULT_GRID,
                              work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive as a stream: bees past K distinct squares with their current count."""
    work = _work(spark, work, "stream-over-threshold")
    out = _visited_job(spark, folder, work, k, grid, max_files_per_trigger)
    if out is None:
        return _empty(spark, "bee_id string, square_count bigint")
    return latest_per_key(out, "bee_id", ["square_count"])


# ------------------------------------------------------------ running snapshots

def _running_counter(spark: SparkSession, work: str, window_seconds: int, grid: GridSpec) -> WindowCounter:
    return WindowCounter(spark, f"{work}/state", FolderSink(f"{work}/counts"), window_seconds, grid=grid,
                         running_sink=FolderSink(f"{work}/snapshots"))


def snapshots_live(landings: DataFrame, work: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                   grid: GridSpec = DEFAULT_GRID, every: str = "1 second") -> StreamingQuery:
    """Publish the open window's counts so far of a live stream of usable landings, until the query is stopped.

    A snapshot goes to ``work/snapshots`` at each interval in which landings have
    arrived; between them the counts stay as they are. Windows go to
    ``work/counts`` when they close.
    """
    counter = _running_counter(landings.sparkSession, work, window_seconds, grid)
    return run_live(landings, counter.process, f"{work}/checkpoint", every)


def stream_running_counts_job(spark: SparkSession, folder: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                              grid: GridSpec = DEFAULT_GRID, work: str | None = None, snapshots: int = 8) -> DataFrame:
    """The archive replayed in arrival order: every square's landings so far in the open window, ``snapshots`` times.

    Each part of the archive stands for what arrives between two snapshots of
    :func:`snapshots_live`; the query ends with the archive. Returns window_start,
    square_id, landings_so_far and published_batch; counts are never reset
    within a window.
    """
    work = _work(spark, work, "stream-running-counts")
    write_in_order(read_landings(spark, folder), "seq", f"{work}/replay", snapshots)
    source = landings_stream(spark, f"{work}/replay", name="part", max_files_per_trigger=1)
    counter = _running_counter(spark, work, window_seconds, grid)
    run_until_done(usable_landings(source, grid, dedupe=False), counter.process, f"{work}/checkpoint")
    out = counter.running_sink.read(spark)
    if out is None:
        return _empty(spark, "window_start bigint, square_id int, landings_so_far bigint, published_batch bigint")
    return out.withColumnRenamed("epoch", "published_batch")


# ------------------------------------------------------------ ingest and save

def ingest_landings_job(spark: SparkSession, folder: str, grid: GridSpec = DEFAULT_GRID, work: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines as a stream into a typed landings table; rejected lines go to a quarantine."""
    work = _work(spark, work, "ingest-landings")
    typed, quarantine = FolderSink(f"{work}/landings"), FolderSink(f"{work}/quarantine")
    source = landing_lines_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    run_until_done(source, LineIngest(typed, quarantine, grid).process, f"{work}/checkpoint")
    out = typed.read(spark)
    if out is None:
        return _empty(spark, "record_id bigint, bee_id string, ts bigint, x int, y int, square_id int")
    return out.drop("epoch")


def read_travellers_once_job(spark: SparkSession, folder: str, work: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Traveller records as a stream, each bee passed on once, when its first readable record arrives."""
    work = _work(spark, work, "read-travellers-once")
    source = traveller_records_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    sink = FolderSink(f"{work}/travellers")
    run_until_done(first_per_key(saveable_travellers(source), ["bee_id"], "record_id"), sink.write, f"{work}/checkpoint")
    out = sink.read(spark)
    if out is None:
        return _empty(spark, "bee_id string, square_count bigint, record_id bigint")
    return out.select("bee_id", "square_count", "record_id")


def save_travellers_job(spark: SparkSession, folder: str, work: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Traveller records as a stream, merged into the travellers table; returns the table."""
    work = _work(spark, work, "save-travellers")
    table = _travellers_table(spark, folder, work)
    source = traveller_records_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    run_until_done(source, TravellerSaver(table).process, f"{work}/checkpoint")
    return table.read()
