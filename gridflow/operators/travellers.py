"""Visited squares per bee and traveller detection.

A bee that has landed on more than K distinct squares is a *traveller*.
Time plays no part here: late or repeated landings still count, and a repeat
landing on a square adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gridflow.config import DEFAULT_K


def visited_squares(usable: DataFrame) -> DataFrame:
    """bee_id, squares (ascending, distinct), square_count.

    ``collect_set`` is combined map-side and holds at most one entry per grid
    square, so even the busiest bee yields a bounded set.
    """
    return (
        usable.groupBy("bee_id")
        .agg(F.array_sort(F.collect_set("square_id")).alias("squares"))
        .select("bee_id", "squares", F.size("squares").cast("bigint").alias("square_count"))
    )


def square_counts(usable: DataFrame) -> DataFrame:
    """bee_id, square_count = number of distinct squares the bee landed on."""
    return (
        usable.select("bee_id", "square_id").distinct()
        .groupBy("bee_id").agg(F.count(F.lit(1)).alias("square_count"))
    )


def over_threshold(usable: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """bee_id, square_count for bees with more than K distinct squares (the current count)."""
    return square_counts(usable).where(F.col("square_count") > F.lit(k))


def first_visits(usable: DataFrame, order_col: str = "seq") -> DataFrame:
    """bee_id, square_id, first_order, first_ts: each bee's first landing on each square.

    ``min`` and ``min_by`` are partial hash aggregates, so a hot bee is
    reduced to one row per square in every map task before the shuffle.
    """
    return usable.groupBy("bee_id", "square_id").agg(
        F.min(order_col).alias("first_order"), F.min_by("ts", order_col).alias("first_ts"))


def detect_travellers(usable: DataFrame, k: int = DEFAULT_K, order_col: str = "seq") -> DataFrame:
    """bee_id, square_count (= K+1), detected_order, detected_ts.

    The detection is the landing, in ``order_col`` order, that adds the bee's
    (K+1)-th distinct square: the (K+1)-th smallest first-visit order. The
    rank filter plans as a per-bee group limit over at most one row per
    square, so no group grows with the number of landings.
    """
    by_arrival = Window.partitionBy("bee_id").orderBy("first_order", "square_id")
    return (
        first_visits(usable, order_col)
        .withColumn("rank", F.row_number().over(by_arrival))
        .where(F.col("rank") == F.lit(k + 1))
        .select("bee_id", F.lit(k + 1).cast("bigint").alias("square_count"),
                F.col("first_order").alias("detected_order"), F.col("first_ts").alias("detected_ts"))
    )


BOTH = "both"
NOT_SAVED = "not_saved"
NOT_DETECTED = "not_detected"


def reconcile_travellers(usable: DataFrame, saved: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """bee_id, status, stored_rows, squares: detected travellers against stored rows.

    One row per bee that is a traveller (more than K distinct squares) or
    has a stored row; ``squares`` is the bee's distinct squares (0 when it
    has no landing) and ``stored_rows`` its stored rows (0 when none). Both
    sides are reduced to one row per bee before a full outer join on bee_id,
    so the join handles bees, not landings.
    """
    squares = square_counts(usable).select("bee_id", F.col("square_count").alias("squares"))
    stored = saved.groupBy("bee_id").agg(F.count(F.lit(1)).alias("stored_rows"))
    joined = squares.join(stored, "bee_id", "full_outer")
    detected = F.coalesce(F.col("squares") > F.lit(k), F.lit(False))
    has_rows = F.col("stored_rows").isNotNull()
    status = (
        F.when(detected & has_rows, F.lit(BOTH))
        .when(detected, F.lit(NOT_SAVED))
        .otherwise(F.lit(NOT_DETECTED))
    )
    return joined.where(detected | has_rows).select(
        "bee_id", status.alias("status"),
        F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
        F.coalesce("squares", F.lit(0)).cast("bigint").alias("squares"),
    )


def detections_per_hour(detections: DataFrame) -> DataFrame:
    """hour_start, travellers, total_travellers: new travellers per hour of detection and the running total.

    The running total is a window over hours, one row per hour with a
    detection, so its size follows the time span, not the population.
    """
    hour = (F.col("detected_ts") - F.pmod(F.col("detected_ts"), F.lit(3600))).cast("bigint")
    per_hour = detections.groupBy(hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("travellers"))
    running = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_hour.select("hour_start", "travellers",
                           F.sum("travellers").over(running).cast("bigint").alias("total_travellers"))
