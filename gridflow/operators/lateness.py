"""Late landings and the corrections they call for."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridflow.config import DEFAULT_WINDOW_SECONDS
from gridflow.operators.arrival import flag_late, open_window_at_arrival
from gridflow.operators.counts import with_window


def late_landings(usable: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                  order_col: str = "seq", lateness_seconds: int = 0) -> DataFrame:
    """seq, bee_id, ts, window_start, open_window_start of each late landing.

    ``usable`` may hold copies (equal seq); a late landing gives one row.
    Only the late rows, a small share, are deduplicated and looked up. With
    ``lateness_seconds``, a window still takes landings until one dated that
    long after its end arrives.
    """
    rows = with_window(usable.select(order_col, "bee_id", "ts"), window_seconds)
    flagged, closes, n_windows = flag_late(rows, order_col, window_seconds, lateness_seconds=lateness_seconds)
    late = flagged.where("is_late").drop("is_late").dropDuplicates([order_col])
    found = open_window_at_arrival(late, closes, n_windows, order_col, window_seconds)
    return found.select(order_col, "bee_id", "ts", "window_start", "open_window_start")


def late_line_corrections(accepted: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                          order_col: str = "record_id", lateness_seconds: int = 0) -> DataFrame:
    """window_start, square_id, late_landings: accepted lines a live counter missed.

    Adding these to the live counts gives the counts of all accepted lines.
    """
    rows = with_window(accepted.select(order_col, "ts", "square_id"), window_seconds)
    flagged, _, _ = flag_late(rows, order_col, window_seconds, lateness_seconds=lateness_seconds)
    return (
        flagged.where("is_late")
        .groupBy("window_start", "square_id")
        .agg(F.count(F.lit(1)).alias("late_landings"))
    )
