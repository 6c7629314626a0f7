"""Landings on a grid finer than the unit squares."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridflow.config import DEFAULT_GRID, GridSpec
from gridflow.operators.counts import densify, landing_and_bee_counts, materialised


def fine_grid(grid: GridSpec, cells_per_unit: int) -> GridSpec:
    return GridSpec(grid.width * cells_per_unit, grid.height * cells_per_unit)


def landing_heat_map(points: DataFrame, cells_per_unit: int = 16, period_seconds: int = 3600,
                     grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """period_start, cell_id, landings and bees for every cell of each period with a landing.

    ``points`` are usable landings with their coordinates; copies (equal seq)
    count once. Cells are numbered like squares, from the bottom left, row by
    row. Counts are reduced per cell before the empty cells are added.
    """
    fine = fine_grid(grid, cells_per_unit)

    def cell(name: str, size: int) -> F.Column:
        return F.least(F.floor(F.col(name) * cells_per_unit), F.lit(size - 1))  # a product may round up to the edge

    cells = points.distinct().select(
        "bee_id", "ts", (cell("x", fine.width) + fine.width * cell("y", fine.height)).cast("int").alias("square_id"))
    counts = materialised(landing_and_bee_counts(cells, period_seconds))
    periods = counts.select("window_start").distinct().count()
    return densify(counts, ["landings", "bees"], fine, period_seconds, n_windows=periods).select(
        F.col("window_start").alias("period_start"), F.col("square_id").alias("cell_id"), "landings", "bees")
