"""Approximate distinct counts with HyperLogLog sketches (Apache DataSketches).

``hll_sketch_agg`` keeps an exact list of hashed ids while a group is small
and switches to a fixed-size HLL sketch (``2^lg_config_k`` registers) once it
grows, so small groups come out exact and large ones within about
``1.04 / sqrt(2^lg_config_k)`` relative standard error (1.6% at the default
12). Sketches are combined map-side and are mergeable: per-window sketches
can be rolled up into longer windows with :func:`merge_bee_sketches`
without reading the landings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridflow.config import DEFAULT_GRID, DEFAULT_K, DEFAULT_WINDOW_SECONDS, GridSpec
from gridflow.operators.counts import with_window

DEFAULT_LG_CONFIG_K = 12


def bee_sketches(usable: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                 lg_config_k: int = DEFAULT_LG_CONFIG_K) -> DataFrame:
    """window_start, square_id, sketch: a mergeable distinct-bee sketch per window and square.

    Sketches leave out empty text, so ids get a prefix.
    """
    return (
        with_window(usable.select("ts", "square_id", "bee_id"), window_seconds)
        .groupBy("window_start", "square_id")
        .agg(F.hll_sketch_agg(F.concat(F.lit("#"), "bee_id"), lg_config_k).alias("sketch"))
    )


def merge_bee_sketches(sketches: DataFrame, window_seconds: int) -> DataFrame:
    """Roll per-window sketches up into windows of ``window_seconds`` (a multiple of the original)."""
    start = (F.col("window_start") - F.pmod(F.col("window_start"), F.lit(int(window_seconds)))).cast("bigint")
    return (sketches.withColumn("window_start", start)
            .groupBy("window_start", "square_id").agg(F.hll_union_agg("sketch").alias("sketch")))


def estimate_bees(sketches: DataFrame, window_seconds: int) -> DataFrame:
    """window_start, window_end, square_id, bees (estimated, at least 1) from sketches."""
    return sketches.select(
        "window_start",
        (F.col("window_start") + F.lit(int(window_seconds))).cast("bigint").alias("window_end"),
        "square_id",
        F.greatest(F.hll_sketch_estimate("sketch"), F.lit(1)).cast("bigint").alias("bees"),
    )


def approx_bee_counts(usable: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                      lg_config_k: int = DEFAULT_LG_CONFIG_K) -> DataFrame:
    """window_start, window_end, square_id, bees (estimated, at least 1)."""
    return estimate_bees(bee_sketches(usable, window_seconds, lg_config_k), window_seconds)


def approx_square_counts(usable: DataFrame, grid: GridSpec = DEFAULT_GRID,
                         lg_config_k: int = DEFAULT_LG_CONFIG_K) -> DataFrame:
    """bee_id, square_count (estimated, clamped to 1..number of squares)."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("square_id", lg_config_k))
    return usable.groupBy("bee_id").agg(
        F.least(F.greatest(estimate, F.lit(1)), F.lit(grid.squares)).cast("bigint").alias("square_count"))


def approx_travellers(usable: DataFrame, k: int = DEFAULT_K, grid: GridSpec = DEFAULT_GRID,
                      lg_config_k: int = DEFAULT_LG_CONFIG_K) -> DataFrame:
    """bee_id, square_count for bees whose estimated distinct squares exceed K.

    Keeps one small sketch per bee instead of its set of squares; bees whose
    true count lies within the error of K may be misclassified.
    """
    return approx_square_counts(usable, grid, lg_config_k).where(F.col("square_count") > F.lit(k))
