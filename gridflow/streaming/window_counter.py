"""Live window counts that close each window exactly when a live counter would.

A live counter keeps one window open, the latest one any landing has
opened so far. A landing in an earlier window is late and is not counted;
a window is final, and published, as soon as a later window opens. With an
allowed lateness, windows stay open that much longer, so several are open at
once. Spark's event-time watermark only approximates this: it advances once
per micro-batch and trails by one batch, so it would count some late landings
and publish windows at other times.

:class:`WindowCounter` is a ``foreachBatch`` function that applies the
exact rule. Within a micro-batch it uses the blockwise lateness operator of
:mod:`gridflow.operators.arrival`; across micro-batches it carries a small
state: the first open window, the window origin, the largest arrival order
seen (so replayed copies are dropped), and the open windows' partial counts
(squares, or square and bee pairs for distinct-bee counts).

A quiet feed closes no windows by itself. :func:`with_ticks` adds rows that
move the clock without being landings.

Everything a batch writes goes to ``epoch=<batch id>`` folders with
overwrite, and the state row is written last. A batch run again after a
failure reads the state of the batch before it and rewrites the same
output, so no window is lost or published twice across restarts.
:meth:`WindowCounter.finish` publishes the open windows when input ends, in
the folder of the next batch. If more input comes, that batch replaces it,
so stopping and resuming gives what one run would have given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.storagelevel import StorageLevel

from gridflow.config import DEFAULT_GRID, DEFAULT_WINDOW_SECONDS, GridSpec
from gridflow.operators.arrival import flag_late, open_window_at_arrival
from gridflow.operators.counts import densify, span_windows
from gridflow.functions.grid import window_start
from gridflow.sources.sinks import FolderSink
from gridflow.sources.tables import read_if_written

LANDINGS = "landings"
BEES = "bees"
SUMMARY = "summary"  # landings and distinct bees side by side

META_SCHEMA = ("open_window bigint, top_window bigint, next_window bigint, origin bigint, max_order bigint, "
               "partials_epoch bigint")


def with_ticks(landings: DataFrame, ticks: DataFrame, order_col: str = "seq") -> DataFrame:
    """Landings and the clock's ``ticks`` (``order_col``, ``ts``), which have no bee and no square.

    A tick closes the windows that a landing of its time would close, and adds
    to no count. Ticks share the landings' arrival order.
    """
    return landings.select(order_col, "bee_id", "ts", "square_id").unionByName(ticks.select(order_col, "ts"),
                                                                             allowMissingColumns=True)


@dataclass
class CounterState:
    epoch: int | None = None
    open_window: int | None = None  # the first window that still takes landings
    top_window: int | None = None  # the latest window opened
    next_window: int | None = None  # the next to publish, once one has been published
    origin: int | None = None
    max_order: int | None = None
    partials_epoch: int | None = None


class WindowCounter:
    """Exact live counts per square per tumbling window over a stream of usable landings.

    Input batches need ``order_col`` (arrival order), ``bee_id``, ``ts`` and
    ``square_id`` (null: a tick of the clock).

    ``origin``: an integer aligns windows to ``origin + n*T``; ``None``
    aligns them to the ts of the first arrival, fixed by the first batch.
    ``measure``: ``"landings"``, ``"bees"`` (distinct bee ids) or
    ``"summary"`` (both, side by side).
    ``dense``: publish every square of every window from the first to the
    last, empty ones as zeros. ``as_records``: publish ``window_start,
    record_key, record_value`` with the square id and count as text.
    ``late_sink``: where late landings go, with the window open on arrival.
    ``running_sink``: where each batch puts the counts so far of every square
    of the windows still open.
    ``lateness_seconds``: how long after its end a window still takes landings,
    by the times of the landings that arrive.
    ``drop_replays``: drop copies, which have equal order. Batches must then
    come in order; one that holds an earlier row than the batches before it
    raises an error, because its windows may be closed already.
    """

    def __init__(self, spark: SparkSession, state_path: str, sink: FolderSink,
                 window_seconds: int = DEFAULT_WINDOW_SECONDS, origin: int | None = 0,
                 measure: str = LANDINGS, dense: bool = False, as_records: bool = False,
                 late_sink: FolderSink | None = None, order_col: str = "seq",
                 drop_replays: bool = True, grid: GridSpec = DEFAULT_GRID,
                 running_sink: FolderSink | None = None, lateness_seconds: int = 0):
        if measure not in (LANDINGS, BEES, SUMMARY):
            raise ValueError(f"measure must be {LANDINGS!r}, {BEES!r} or {SUMMARY!r}")
        self.spark = spark
        self.state_path = state_path.rstrip("/")
        self.sink = sink
        self.late_sink = late_sink
        self.running_sink = running_sink
        self.lateness_seconds = int(lateness_seconds)
        self.window_seconds = int(window_seconds)
        self.fixed_origin = origin
        self.measure = measure
        self.dense = dense
        self.as_records = as_records
        self.order_col = order_col
        self.drop_replays = drop_replays
        self.grid = grid

    # ------------------------------------------------------------------ state

    def _meta_path(self) -> str:
        return self.state_path + "/meta"

    def _open_path(self) -> str:
        return self.state_path + "/open"

    def load_state(self, before_epoch: int | None = None) -> CounterState:
        """State left by the batch before ``before_epoch`` (by the last batch if None)."""
        if before_epoch is None:
            meta = read_if_written(self.spark, self._meta_path())
            last = None if meta is None else meta.agg(F.max("epoch")).first()[0]
            before_epoch = 0 if last is None else int(last) + 1
        if before_epoch == 0:
            return CounterState()
        row = self.spark.read.schema(META_SCHEMA).parquet(f"{self._meta_path()}/epoch={before_epoch - 1}").first()
        return CounterState(epoch=before_epoch - 1, **row.asDict())

    def _open_partials(self, state: CounterState) -> DataFrame | None:
        if state.partials_epoch is None:
            return None
        return self.spark.read.parquet(f"{self._open_path()}/epoch={state.partials_epoch}")

    def _write_meta(self, epoch: int, state: CounterState) -> None:
        row = [(state.open_window, state.top_window, state.next_window, state.origin, state.max_order,
                state.partials_epoch)]
        (self.spark.createDataFrame(row, META_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{self._meta_path()}/epoch={int(epoch)}"))

    def _skip(self, epoch: int, state: CounterState) -> None:
        """Pass the state on from a batch without landings, which closes no window."""
        self.sink.write(self._publishable(self._finalise(self._empty_partials()), None, None), epoch)
        self._write_meta(epoch, state)

    # ------------------------------------------------------------------ output

    def _partial_columns(self) -> list[str]:
        if self.measure == LANDINGS:
            return ["window_start", "square_id", "landings"]
        if self.measure == BEES:
            return ["window_start", "square_id", "bee_id"]
        return ["window_start", "square_id", "bee_id", "landings"]

    def _partials(self, counted: DataFrame) -> DataFrame:
        """This batch's counted rows reduced to partial rows of the open and closed windows."""
        if self.measure == LANDINGS:
            return counted.groupBy("window_start", "square_id").agg(
                F.count(F.lit(1)).cast("bigint").alias("landings"))
        if self.measure == BEES:
            return counted.select("window_start", "square_id", "bee_id").distinct()
        return counted.groupBy("window_start", "square_id", "bee_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("landings"))

    def _empty_partials(self) -> DataFrame:
        types = {"window_start": "bigint", "square_id": "int", "bee_id": "string", "landings": "bigint"}
        return self.spark.createDataFrame([], ", ".join(f"{c} {types[c]}" for c in self._partial_columns()))

    def _value_columns(self) -> list[str]:
        return [LANDINGS, BEES] if self.measure == SUMMARY else [self.measure]

    def _finalise(self, partials: DataFrame) -> DataFrame:
        """(window, square) counts from partial rows."""
        if self.measure == LANDINGS:
            return partials.groupBy("window_start", "square_id").agg(
                F.sum("landings").cast("bigint").alias("landings"))
        if self.measure == BEES:
            return partials.distinct().groupBy("window_start", "square_id").agg(
                F.count(F.lit(1)).alias("bees"))
        per_bee = partials.groupBy("window_start", "square_id", "bee_id").agg(F.sum("landings").alias("n"))
        return per_bee.groupBy("window_start", "square_id").agg(
            F.sum("n").cast("bigint").alias("landings"), F.count(F.lit(1)).alias("bees"))

    def _publishable(self, counts: DataFrame, first: int | None, last: int | None) -> DataFrame:
        values = self._value_columns()
        value = values[0]
        if first is None or last is None or first > last:
            counts = counts.limit(0)
        if self.dense and first is not None and last is not None and first <= last:
            windows = span_windows(self.spark, first, last, self.window_seconds)
            n_windows = (last - first) // self.window_seconds + 1
            counts = densify(counts, values, self.grid, self.window_seconds, windows, n_windows)
        else:
            counts = counts.withColumn(
                "window_end", (F.col("window_start") + F.lit(self.window_seconds)).cast("bigint"))
        if self.as_records:
            return counts.select("window_start", F.col("square_id").cast("string").alias("record_key"),
                                 F.col(value).cast("string").alias("record_value"))
        return counts.select("window_start", "window_end", "square_id", *values)

    # ------------------------------------------------------------------ batches

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """The ``foreachBatch`` function."""
        state = self.load_state(epoch_id)
        order = self.order_col
        rows = batch.select(order, "bee_id", "ts", "square_id")
        if self.drop_replays:
            rows = rows.distinct()
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if self.drop_replays and state.max_order is not None:
                if not rows.where(F.col(order) < F.lit(int(state.max_order))).isEmpty():
                    raise ValueError(f"batch {epoch_id} holds rows with {order} below {state.max_order}, which an earlier"
                                     " batch has reached; order the files, or read them in one batch")
                self._process_rows(rows.where(F.col(order) > F.lit(int(state.max_order))), epoch_id, state)
                return
            self._process_rows(rows, epoch_id, state)
        finally:
            rows.unpersist()

    def _process_rows(self, rows: DataFrame, epoch_id: int, state: CounterState) -> None:
        order = self.order_col
        origin = state.origin if state.origin is not None else self.fixed_origin
        if origin is None:
            first = rows.agg(F.min_by("ts", order).alias("first_ts")).first()
            if first is None or first["first_ts"] is None:
                self._skip(epoch_id, state)
                return
            origin = int(first["first_ts"])

        carry = state.open_window
        windowed = rows.withColumn("window_start", window_start(F.col("ts"), self.window_seconds, origin))
        flagged, closes, n_windows = flag_late(windowed, order, self.window_seconds, carry, self.lateness_seconds)
        if n_windows == 0:
            self._skip(epoch_id, state)
            return
        flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ends = closes.agg(F.max("window_start").alias("top"), F.max("last_ts").alias("ts"),
                              F.max("last_order").alias("order")).first()
            reach = ends["ts"] - self.lateness_seconds
            opened = reach - (reach - origin) % self.window_seconds
            opened = opened if carry is None else max(carry, opened)
            top = ends["top"] if state.top_window is None else max(state.top_window, ends["top"])
            max_order = ends["order"] if state.max_order is None else max(ends["order"], state.max_order)

            partials = self._partials(flagged.where(~F.col("is_late") & F.col("square_id").isNotNull()))
            previous = self._open_partials(state)
            if previous is not None:
                partials = partials.unionByName(previous.select(*self._partial_columns()))
            partials = partials.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                is_open = F.col("window_start") >= F.lit(opened)
                first = state.next_window
                if first is None:
                    first = partials.where(~is_open).agg(F.min("window_start")).first()[0]
                closed = self._finalise(partials.where(~is_open))
                self.sink.write(self._publishable(closed, first, opened - self.window_seconds), epoch_id)
                still_open = partials.where(is_open)
                still_open.select(*self._partial_columns()).write.mode("overwrite").parquet(
                    f"{self._open_path()}/epoch={int(epoch_id)}")
                if self.running_sink is not None:
                    self.running_sink.write(self._running(self._finalise(still_open)), epoch_id)
            finally:
                partials.unpersist()
            if self.late_sink is not None:
                late = flagged.where(F.col("is_late") & F.col("square_id").isNotNull()).drop("is_late")
                found = open_window_at_arrival(late, closes, n_windows, order, self.window_seconds, state.top_window)
                self.late_sink.write(
                    found.select(order, "bee_id", "ts", "window_start", "open_window_start"), epoch_id)
        finally:
            flagged.unpersist()
        self._write_meta(epoch_id, CounterState(
            open_window=opened, top_window=top, next_window=None if first is None else max(first, opened), origin=origin,
            max_order=max_order, partials_epoch=epoch_id))

    def _running(self, counts: DataFrame) -> DataFrame:
        """Every square of the open windows that have a landing, with its counts so far."""
        dense = densify(counts, self._value_columns(), self.grid, self.window_seconds)
        return dense.select("window_start", "square_id", *(F.col(c).alias(f"{c}_so_far") for c in self._value_columns()))

    def finish(self) -> None:
        """Publish the open windows when input has ended.

        They go where the next batch will write, and the state stays as it is:
        if input goes on, the next batch counts the windows to their ends.
        """
        state = self.load_state()
        partials = self._open_partials(state)
        if partials is None:
            return
        counts = self._finalise(partials.select(*self._partial_columns()))
        span = partials.agg(F.min("window_start").alias("first"), F.max("window_start").alias("last")).first()
        first = span["first"] if state.next_window is None else state.next_window
        self.sink.write(self._publishable(counts, first, span["last"]), state.epoch + 1)

    # ------------------------------------------------------------------ results

    def results(self) -> DataFrame | None:
        """Everything published."""
        out = self.sink.read(self.spark)
        return None if out is None else out.drop("epoch")
