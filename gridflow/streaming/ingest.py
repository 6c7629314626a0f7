"""Load raw landing lines into a typed table and a quarantine, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.storagelevel import StorageLevel

from gridflow.config import DEFAULT_GRID, GridSpec
from gridflow.operators.lines import parse_landing_lines
from gridflow.sources.sinks import FolderSink


class LineIngest:
    """``foreachBatch`` function: accepted lines to ``typed``, the rest to ``quarantine``.

    Both outputs are written per batch with overwrite, so a batch run again
    after a failure replaces its own rows: every record_id ends up once, in
    exactly one of the two tables.
    """

    def __init__(self, typed: FolderSink, quarantine: FolderSink, grid: GridSpec = DEFAULT_GRID):
        self.typed = typed
        self.quarantine = quarantine
        self.grid = grid

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        parsed = parse_landing_lines(batch, self.grid).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.typed.write(
                parsed.where(F.col("reason").isNull())
                .select("record_id", "bee_id", "ts", "x", "y", "square_id"), epoch_id)
            self.quarantine.write(
                parsed.where(F.col("reason").isNotNull()).select("record_id", "line", "reason"), epoch_id)
        finally:
            parsed.unpersist()
