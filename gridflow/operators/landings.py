"""Typed landings: usability, validation, square assignment and formatting.

A landing is *usable* when bee_id, ts, x and y are all present and the point
lies in [0, width) x [0, height). A ts too large for a window with 64-bit bounds
counts as missing. Rows with equal ``seq`` are exact copies of
one landing; operators that count landings keep one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridflow.config import DEFAULT_GRID, GridSpec
from gridflow.functions.grid import in_grid_points, in_time, square_of_point
from gridflow.functions.lines import BAD_ID, MISSING, OUT_OF_GRID, format_line, is_uuid


def _present(df: DataFrame) -> F.Column:
    return (F.col("bee_id").isNotNull() & F.col("ts").isNotNull()
            & F.col("x").isNotNull() & F.col("y").isNotNull())


def _complete(df: DataFrame, latest_ts: int | None = None) -> F.Column:
    return _present(df) & in_time(F.col("ts"), latest_ts)


def usable_points(landings: DataFrame, grid: GridSpec = DEFAULT_GRID, latest_ts: int | None = None) -> DataFrame:
    """seq, bee_id, ts, x and y of each usable landing, copies included."""
    return (landings.where(_complete(landings, latest_ts) & in_grid_points(F.col("x"), F.col("y"), grid))
            .select("seq", "bee_id", "ts", "x", "y"))


def usable_landings(landings: DataFrame, grid: GridSpec = DEFAULT_GRID, dedupe: bool = True,
                    latest_ts: int | None = None) -> DataFrame:
    """seq, bee_id, ts, square_x, square_y, square_id of each usable landing.

    Filter and projection come first so the parquet scan reads four columns
    and the optional copy removal shuffles only narrow rows. Set-based
    consumers (distinct bees, distinct squares, first visits) pass
    ``dedupe=False``: copies cannot change a set, and skipping the dedupe
    avoids a full shuffle keyed by seq. ``latest_ts`` leaves out landings dated
    after it.
    """
    usable = (
        usable_points(landings, grid, latest_ts)
        .select(
            "seq", "bee_id", "ts",
            F.floor("x").cast("int").alias("square_x"),
            F.floor("y").cast("int").alias("square_y"),
            square_of_point(F.col("x"), F.col("y"), grid).alias("square_id"),
        )
    )
    return usable.distinct() if dedupe else usable


def validate_landings(landings: DataFrame, grid: GridSpec = DEFAULT_GRID,
                      require_uuid: bool = False) -> DataFrame:
    """seq, accepted, reason for each distinct seq; reason is the first failing check."""
    reason = (
        F.when(~_complete(landings), F.lit(MISSING))
        .when(~in_grid_points(F.col("x"), F.col("y"), grid), F.lit(OUT_OF_GRID))
    )
    if require_uuid:
        reason = reason.when(~is_uuid(F.col("bee_id")), F.lit(BAD_ID))
    checked = landings.select("seq", reason.alias("reason")).distinct()
    return checked.select("seq", F.col("reason").isNull().alias("accepted"), "reason")


def assign_squares(landings: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """One row per usable landing with the square it falls in."""
    return usable_landings(landings, grid).select(
        "seq", "bee_id", "ts", "square_x", "square_y", "square_id")


def format_landings(landings: DataFrame) -> DataFrame:
    """seq, record_key (null), line for each row with all four values present.

    Coordinates are floored, not range-checked, so the lines reproduce the
    archive as sensors would have sent it. Copies of a landing stay copies.
    """
    return landings.where(_present(landings)).select(
        "seq",
        F.lit(None).cast("string").alias("record_key"),
        format_line(F.col("bee_id"), F.col("ts"), F.col("x"), F.col("y")).alias("line"),
    )
