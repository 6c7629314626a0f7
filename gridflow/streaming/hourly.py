"""How many bees became travellers in each hour, kept current over a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridflow.sources.sinks import FolderSink

SCHEMA = "hour_start bigint, new_travellers bigint"


class HourlyDetections:
    """``foreachBatch`` function over detections (``detected_ts``), each of which comes once.

    The totals of all hours, one row each, are written anew for every batch;
    a batch reads those of the batch before it, so one that runs again counts
    no bee twice. ``sink`` gets the hours whose number changed.
    """

    def __init__(self, spark: SparkSession, state_path: str, sink: FolderSink):
        self.spark = spark
        self.totals = FolderSink(state_path)
        self.sink = sink

    def _totals(self, epoch_id: int) -> DataFrame:
        if epoch_id < 0:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(f"{self.totals.path}/epoch={epoch_id}")

    def process(self, detections: DataFrame, epoch_id: int) -> None:
        hour = (F.col("detected_ts") - F.pmod(F.col("detected_ts"), F.lit(3600))).cast("bigint")
        new = detections.groupBy(hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("added"))
        before = self._totals(epoch_id - 1)
        joined = before.join(new, "hour_start", "full_outer").select(
            "hour_start", (F.coalesce("new_travellers", F.lit(0)) + F.coalesce("added", F.lit(0))).alias("new_travellers"))
        self.totals.write(joined.coalesce(1), epoch_id)
        changed = self._totals(epoch_id).join(before, ["hour_start", "new_travellers"], "left_anti")
        self.sink.write(changed, epoch_id)
