"""Batch jobs over the tables of one data folder.

Every job is a function ``(spark, folder, **parameters) -> DataFrame``. It
reads the parquet tables it needs from ``folder`` and returns a lazy
DataFrame; nothing is collected except a few scalars (window span, origin)
needed to plan the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridflow.config import DEFAULT_GRID, DEFAULT_K, DEFAULT_WINDOW_SECONDS, GridSpec
from gridflow.operators import (
    approx, counts, feed_health, heat_map, landings, lateness, lines, movements, records, travellers,
)
from gridflow.sources.tables import (
    read_landing_lines, read_landings, read_saved_travellers, read_traveller_records,
)


# ---------------------------------------------------------------- archive counts

def landing_counts_job(spark: SparkSession, folder: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                       grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Landings per square per epoch-aligned window over the archive, late ones included."""
    usable = landings.usable_landings(read_landings(spark, folder), grid)
    return counts.landing_counts(usable, window_seconds)


def bee_counts_job(spark: SparkSession, folder: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                   grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Distinct bees per square per epoch-aligned window over the archive."""
    usable = landings.usable_landings(read_landings(spark, folder), grid, dedupe=False)
    return counts.bee_counts(usable, window_seconds)


def window_square_summary_job(spark: SparkSession, folder: str,
                              window_seconds: int = DEFAULT_WINDOW_SECONDS,
                              grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Landings and distinct bees for every square of every window, empty windows included."""
    usable = landings.usable_landings(read_landings(spark, folder), grid)
    return counts.window_square_summary(spark, usable, window_seconds, grid)


def landing_counts_anchored_job(spark: SparkSession, folder: str,
                                window_seconds: int = DEFAULT_WINDOW_SECONDS,
                                origin: int | None = None, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Landings per square in windows aligned to ``origin`` (default: first arrival's ts)."""
    usable = landings.usable_landings(read_landings(spark, folder), grid)
    if origin is None:
        rows = landings.usable_landings(read_landings(spark, folder), grid, dedupe=False)
        origin = counts.first_arrival_origin(rows, "seq") or 0
    return counts.landing_counts(usable, window_seconds, origin)


def dense_counts_job(spark: SparkSession, folder: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                     grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Every square, zeros included, of each window holding a usable landing."""
    usable = landings.usable_landings(read_landings(spark, folder), grid)
    return counts.dense_counts(usable, window_seconds, grid)


def gap_filled_counts_job(spark: SparkSession, folder: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                          grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Every square of every window from the first to the last landing."""
    usable = landings.usable_landings(read_landings(spark, folder), grid)
    return counts.gap_filled_counts(spark, usable, window_seconds, grid)


def running_counts_job(spark: SparkSession, folder: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                       grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Running count per window and square at each event-time second it grew."""
    usable = landings.usable_landings(read_landings(spark, folder), grid)
    return counts.running_counts(usable, window_seconds)


def late_landings_job(spark: SparkSession, folder: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                      grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Archive landings that arrived after a later window had opened."""
    usable = landings.usable_landings(read_landings(spark, folder), grid, dedupe=False)
    return lateness.late_landings(usable, window_seconds, "seq")


def busiest_squares_job(spark: SparkSession, folder: str, top: int = 3, period_seconds: int = 3600,
                        grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """The busiest squares of each hour of the archive, by landings."""
    usable = landings.usable_landings(read_landings(spark, folder), grid)
    return counts.busiest_squares(usable, top, period_seconds)


# ------------------------------------------------------------- archive checks

def validate_landings_job(spark: SparkSession, folder: str, require_uuid: bool = False,
                          grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """First failing check of each archive landing."""
    return landings.validate_landings(read_landings(spark, folder), grid, require_uuid)


def assign_squares_job(spark: SparkSession, folder: str, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """The square of each usable archive landing."""
    return landings.assign_squares(read_landings(spark, folder), grid)


# ------------------------------------------------------------- travellers

def visited_squares_job(spark: SparkSession, folder: str, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    usable = landings.usable_landings(read_landings(spark, folder), grid, dedupe=False)
    return travellers.visited_squares(usable)


def square_counts_job(spark: SparkSession, folder: str, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    usable = landings.usable_landings(read_landings(spark, folder), grid, dedupe=False)
    return travellers.square_counts(usable)


def over_threshold_job(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                       grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    usable = landings.usable_landings(read_landings(spark, folder), grid, dedupe=False)
    return travellers.over_threshold(usable, k)


def detect_travellers_job(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                          grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Each bee once, at the archive landing that first takes it past K squares."""
    usable = landings.usable_landings(read_landings(spark, folder), grid, dedupe=False)
    return travellers.detect_travellers(usable, k, "seq").select(
        "bee_id", "square_count", F.col("detected_order").alias("detected_seq"), "detected_ts")


def traveller_detections_per_hour_job(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                                      grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """How many bees became travellers in each hour of the archive, and how many so far."""
    usable = landings.usable_landings(read_landings(spark, folder), grid, dedupe=False)
    return travellers.detections_per_hour(travellers.detect_travellers(usable, k, "seq"))


# ------------------------------------------------------------- movements

def locate_bees_job(spark: SparkSession, folder: str, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Each bee's last known time and square, from the archive and the landing lines."""
    usable = landings.usable_landings(read_landings(spark, folder), grid, dedupe=False)
    return movements.locate_bees(usable, lines.accepted_lines(read_landing_lines(spark, folder), grid))


def flights_between_squares_job(spark: SparkSession, folder: str, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """How often, and how many, bees flew from each square to each other."""
    usable = landings.usable_landings(read_landings(spark, folder), grid, dedupe=False)
    return movements.flights_between_squares(usable)


def respelled_bees_job(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                       grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Bees whose UUID arrives in several letter cases, and how that splits their squares."""
    return movements.respelled_bees(lines.accepted_lines(read_landing_lines(spark, folder), grid), k)


def flight_distances_job(spark: SparkSession, folder: str, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """How far each bee has flown over the archive, and its longest flight."""
    return movements.flight_distances(landings.usable_points(read_landings(spark, folder), grid))


def landing_heat_map_job(spark: SparkSession, folder: str, cells_per_unit: int = 16,
                         grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Landings and bees of each hour in every cell of a fine grid, empty cells included."""
    points = landings.usable_points(read_landings(spark, folder), grid)
    return heat_map.landing_heat_map(points, cells_per_unit, grid=grid).withColumnRenamed("period_start", "hour_start")


# ------------------------------------------------------------- estimates

def approx_bee_counts_job(spark: SparkSession, folder: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                          grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    usable = landings.usable_landings(read_landings(spark, folder), grid, dedupe=False)
    return approx.approx_bee_counts(usable, window_seconds)


def approx_square_counts_job(spark: SparkSession, folder: str, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    usable = landings.usable_landings(read_landings(spark, folder), grid, dedupe=False)
    return approx.approx_square_counts(usable, grid)


def approx_travellers_job(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                          grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    usable = landings.usable_landings(read_landings(spark, folder), grid, dedupe=False)
    return approx.approx_travellers(usable, k, grid)


# ------------------------------------------------------------- raw lines

def check_landing_lines_job(spark: SparkSession, folder: str, require_uuid: bool = False,
                            grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    return lines.check_landing_lines(read_landing_lines(spark, folder), grid, require_uuid)


def rejection_summary_job(spark: SparkSession, folder: str, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    return lines.rejection_summary(read_landing_lines(spark, folder), grid)


def feed_health_job(spark: SparkSession, folder: str, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Lines received, lines rejected and delays of landings, for each hour of receipt."""
    return feed_health.feed_health(read_landing_lines(spark, folder), grid)


def late_line_corrections_job(spark: SparkSession, folder: str,
                              window_seconds: int = DEFAULT_WINDOW_SECONDS,
                              grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    accepted = lines.accepted_lines(read_landing_lines(spark, folder), grid)
    return lateness.late_line_corrections(accepted, window_seconds, "record_id")


def reconcile_travellers_job(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                             grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    accepted = lines.accepted_lines(read_landing_lines(spark, folder), grid)
    return travellers.reconcile_travellers(accepted, read_saved_travellers(spark, folder), k)


# ------------------------------------------------------------- traveller records and table

def decode_travellers_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.decode_travellers(read_traveller_records(spark, folder))


def load_saved_travellers_job(spark: SparkSession, folder: str) -> DataFrame:
    return read_saved_travellers(spark, folder).select("bee_id", "square_count")
