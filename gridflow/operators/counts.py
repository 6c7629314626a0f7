"""Landing and distinct-bee counts per grid square per tumbling window.

Input is a frame of usable landings with at least ``ts`` and ``square_id``
(and ``bee_id`` for distinct-bee counts), such as the output of
:func:`gridflow.operators.landings.usable_landings` or
:func:`gridflow.operators.lines.accepted_lines`.

Windows are half-open ``[start, start + T)``. By default they are aligned to
multiples of T; an ``origin`` aligns them to ``origin + n*T`` instead.
All grouping is done with built-in aggregates, which combine partial counts
map-side, so a hot square or a hot bee never sends its raw rows through one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gridflow.config import DEFAULT_GRID, DEFAULT_WINDOW_SECONDS, GridSpec, ensure_checkpoint_dir
from gridflow.functions.grid import window_start


def with_window(df: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                origin: int | Column = 0) -> DataFrame:
    """Adds ``window_start`` (bigint epoch seconds) for the row's ``ts``."""
    return df.withColumn("window_start", window_start(F.col("ts"), window_seconds, origin))


def _with_end(df: DataFrame, window_seconds: int) -> DataFrame:
    return df.withColumn("window_end", (F.col("window_start") + F.lit(int(window_seconds))).cast("bigint"))


def landing_counts(usable: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                   origin: int | Column = 0) -> DataFrame:
    """window_start, window_end, square_id, landings: a repeat landing counts again."""
    counted = (
        with_window(usable.select("ts", "square_id"), window_seconds, origin)
        .groupBy("window_start", "square_id")
        .agg(F.count(F.lit(1)).alias("landings"))
    )
    return _with_end(counted, window_seconds).select("window_start", "window_end", "square_id", "landings")


def bee_counts(usable: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
               origin: int | Column = 0) -> DataFrame:
    """window_start, window_end, square_id, bees: distinct bee ids (case-sensitive).

    Two explicit phases: (window, square, bee) first, which collapses a hot
    bee's repeats map-side, then a count per (window, square).
    """
    pairs = (
        with_window(usable.select("ts", "square_id", "bee_id"), window_seconds, origin)
        .select("window_start", "square_id", "bee_id").distinct()
    )
    counted = pairs.groupBy("window_start", "square_id").agg(F.count(F.lit(1)).alias("bees"))
    return _with_end(counted, window_seconds).select("window_start", "window_end", "square_id", "bees")


def landing_and_bee_counts(usable: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """window_start, square_id, landings, bees for each (window, square) with a landing."""
    per_bee = (
        with_window(usable.select("ts", "square_id", "bee_id"), window_seconds)
        .groupBy("window_start", "square_id", "bee_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return per_bee.groupBy("window_start", "square_id").agg(
        F.sum("n").cast("bigint").alias("landings"), F.count(F.lit(1)).alias("bees"))


def first_arrival_origin(usable: DataFrame, order_col: str = "seq") -> int | None:
    """ts of the first-arriving usable landing (smallest ``order_col``), as a number.

    A single scalar aggregate; ``min_by`` is combined map-side.
    """
    row = usable.agg(F.min_by("ts", order_col).alias("origin")).first()
    return None if row is None or row["origin"] is None else int(row["origin"])


def window_span(counts: DataFrame) -> tuple[int, int] | None:
    """Smallest and largest ``window_start`` of a counts frame (one scalar aggregate)."""
    row = counts.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def span_windows(spark: SparkSession, first: int, last: int,
                 window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """``window_start`` of every window from ``first`` to ``last``, generated in parallel."""
    n_windows = (last - first) // window_seconds + 1
    return spark.range(n_windows).select(
        (F.lit(first) + F.col("id") * F.lit(int(window_seconds))).cast("bigint").alias("window_start"))


# Dense rows generated per task when a dense grid is exploded.
DENSE_ROWS_PER_TASK = 1_000_000


def densify(counts: DataFrame, value_cols: list[str], grid: GridSpec = DEFAULT_GRID,
            window_seconds: int = DEFAULT_WINDOW_SECONDS, windows: DataFrame | None = None,
            n_windows: int | None = None) -> DataFrame:
    """Every square of every window, 0 where ``counts`` has no row.

    Each window's counts are first folded into one list of at most
    ``grid.squares`` entries in order, so the shuffle moves one row per window;
    the windows x squares rows are only generated in the last stage, where each
    entry is followed by the empty squares up to the next one. That takes time
    in proportion to the squares, however large the grid is. ``windows`` (one
    ``window_start`` column) lists the windows to report; by default, those
    present in ``counts``. ``n_windows`` (an upper bound) sizes the last stage so
    each task generates about ``DENSE_ROWS_PER_TASK`` rows; without the explicit
    partition count, adaptive execution would fold the small per-window
    shuffle into a single task.
    """
    values = [F.col(c).cast("bigint").alias(c) for c in value_cols]
    cell_type = "struct<square_id:int," + ",".join(f"{c}:bigint" for c in value_cols) + ">"
    cell = F.struct(F.col("square_id").cast("int").alias("square_id"), *values)
    per_window = counts.groupBy("window_start").agg(F.array_sort(F.collect_list(cell)).alias("cells"))
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    parts = parallelism
    if n_windows:
        parts = max(parallelism, -(-n_windows * grid.squares // DENSE_ROWS_PER_TASK))
    if windows is not None:
        # The spine sets the partitioning; the per-window side is broadcast or shuffled to match it.
        spine = windows.select("window_start").repartition(parts, "window_start")
        per_window = spine.join(per_window, "window_start", "left")
    else:
        per_window = per_window.repartition(parts, "window_start")
    # A run is a cell and the empty squares behind it. The first has no cell, only the squares before all cells.
    start = F.struct(F.lit(0), *[F.lit(0) for _ in value_cols]).cast(cell_type)
    cells = F.concat(F.array(start), F.coalesce("cells", F.array().cast(f"array<{cell_type}>")))
    runs = F.transform(cells, lambda c, i: F.struct(
        c.alias("cell"), F.coalesce(F.get("cells", i)["square_id"], F.lit(grid.squares)).alias("until")))
    runs = per_window.select("window_start", F.inline(runs)).where("until > cell.square_id")
    squares = runs.select("window_start", "cell", F.explode(
        F.sequence(F.col("cell.square_id"), F.col("until") - 1)).alias("square_id"))
    return squares.select(
        "window_start",
        (F.col("window_start") + F.lit(int(window_seconds))).cast("bigint").alias("window_end"),
        "square_id",
        *[F.when(F.col("square_id") == F.col("cell.square_id"), F.col(f"cell.{c}")).otherwise(F.lit(0)).cast("bigint").alias(c)
          for c in value_cols],
    )


def materialised(counts: DataFrame) -> DataFrame:
    """Counts are read twice (span, then grid); checkpoint them so the input is aggregated once.

    They are at most windows x squares rows, whatever the input size.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    return counts.checkpoint(eager=True)


def _window_count(span: tuple[int, int] | None, window_seconds: int) -> int | None:
    return None if span is None else (span[1] - span[0]) // window_seconds + 1


def dense_counts(usable: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                 grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """All squares, zeros included, for each window holding at least one landing."""
    counts = materialised(landing_counts(usable, window_seconds))
    n_windows = _window_count(window_span(counts), window_seconds)
    return densify(counts, ["landings"], grid, window_seconds, n_windows=n_windows)


def gap_filled(spark: SparkSession, counts: DataFrame, value_cols: list[str],
               window_seconds: int = DEFAULT_WINDOW_SECONDS, grid: GridSpec = DEFAULT_GRID,
               span: tuple[int, int] | None = None) -> DataFrame:
    """Every square of every window from the first to the last window in ``counts``.

    A caller that has materialised the counts and knows their ``span`` passes it.
    """
    if span is None:
        counts = materialised(counts)
        span = window_span(counts)
    if span is None:
        return densify(counts, value_cols, grid, window_seconds)
    windows = span_windows(spark, span[0], span[1], window_seconds)
    return densify(counts, value_cols, grid, window_seconds, windows, _window_count(span, window_seconds))


def gap_filled_counts(spark: SparkSession, usable: DataFrame,
                      window_seconds: int = DEFAULT_WINDOW_SECONDS,
                      grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """All squares of every window from the first to the last landing, empty windows as zeros."""
    return gap_filled(spark, landing_counts(usable, window_seconds), ["landings"], window_seconds, grid)


def window_square_summary(spark: SparkSession, usable: DataFrame,
                          window_seconds: int = DEFAULT_WINDOW_SECONDS,
                          grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Landings and distinct bees for every square of every window, first to last."""
    counts = landing_and_bee_counts(usable, window_seconds)
    return gap_filled(spark, counts, ["landings", "bees"], window_seconds, grid)


def running_counts(usable: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """window_start, square_id, as_of, landings_so_far at each second a square's count grew.

    Landings are first counted per (window, square, second); the running sum
    then runs over at most T rows per (window, square).
    """
    per_second = (
        with_window(usable.select("ts", "square_id"), window_seconds)
        .groupBy("window_start", "square_id", F.col("ts").alias("as_of"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    running = Window.partitionBy("window_start", "square_id").orderBy("as_of").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_second.select(
        "window_start", "square_id", "as_of",
        F.sum("n").over(running).cast("bigint").alias("landings_so_far"))


def busiest_squares(usable: DataFrame, top: int = 3, period_seconds: int = 3600) -> DataFrame:
    """period_start, rank, square_id, landings, bees: the ``top`` busiest squares of each period.

    Ranked by landings, then distinct bees, then square id. Counts are
    aggregated first, so the ranking sees at most one row per square per
    period; the rank filter plans as a per-period group limit.
    """
    counts = landing_and_bee_counts(usable, period_seconds).withColumnRenamed("window_start", "period_start")
    order = Window.partitionBy("period_start").orderBy(
        F.col("landings").desc(), F.col("bees").desc(), F.col("square_id"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= F.lit(int(top)))
            .select("period_start", F.col("rank").cast("int").alias("rank"), "square_id", "landings", "bees"))
