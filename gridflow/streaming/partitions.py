"""One arrival order for a feed that comes in several partitions.

Offsets order the records of one partition only. Records of all partitions are
therefore ordered by time of receipt, then partition, then offset. A record waits
until every partition has passed its time, because an earlier one may still come.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gridflow.sources.sinks import FolderSink

REACHED_SCHEMA = "feed_partition int, reached timestamp, next_id bigint"
ORDER = ["received_at", "feed_partition", "record_id"]


class ArrivalOrder:
    """``foreachBatch`` function that hands a feed's records on in arrival order.

    Records need ``received_at``, ``feed_partition`` and ``record_id`` (their
    offset). ``process(rows, epoch_id)`` gets them without the partition, and
    with a ``record_id`` that counts all records in order. Waiting records and
    the times reached are kept in a folder for each batch, so a batch that runs
    again hands on the same records under the same numbers.

    A partition that is quiet for ``idle_seconds`` by the others' time holds them
    back no longer; what it brings later comes after what has been handed on.
    """

    def __init__(self, spark: SparkSession, state_path: str, partitions: int, process: Callable[[DataFrame, int], None],
                 idle_seconds: int = 600):
        self.spark = spark
        self.waiting = FolderSink(f"{state_path.rstrip('/')}/waiting")
        self.reached = FolderSink(f"{state_path.rstrip('/')}/reached")
        self.ordered = FolderSink(f"{state_path.rstrip('/')}/ordered")
        self.partitions = int(partitions)
        self.hand_on = process
        self.idle_seconds = int(idle_seconds)

    def _before(self, sink: FolderSink, epoch_id: int, schema) -> DataFrame:
        if epoch_id == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{sink.path}/epoch={epoch_id - 1}")

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        known = self._before(self.reached, epoch_id, REACHED_SCHEMA)
        next_id = known.agg(F.max("next_id")).first()[0] or 0
        reached = (batch.groupBy("feed_partition").agg(F.max("received_at").alias("reached"))
                   .unionByName(known.drop("next_id")).groupBy("feed_partition").agg(F.max("reached").alias("reached")))
        times = [r.reached for r in reached.collect()]  # one row for each partition
        # Times are compared in Spark, which knows the session's time zone.
        bound = None
        if times:
            idle = F.max("reached") - F.make_dt_interval(secs=F.lit(self.idle_seconds))
            slowest = F.min("reached") if len(times) >= self.partitions else idle
            bound = reached.agg(F.greatest(slowest, idle).alias("bound"))
        rows = batch.select(*batch.columns).unionByName(self._before(self.waiting, epoch_id, batch.schema))
        rows = rows.withColumn("bound", F.lit(None).cast("timestamp")) if bound is None else rows.join(F.broadcast(bound))
        passed = F.coalesce(F.col("received_at") < F.col("bound"), F.lit(False))
        self.waiting.write(rows.where(~passed).drop("bound"), epoch_id)
        handed = self._hand_on(rows.where(passed).drop("bound"), next_id, epoch_id)
        self.reached.write(reached.withColumn("next_id", F.lit(next_id + handed)).coalesce(1), epoch_id)

    def _hand_on(self, rows: DataFrame, next_id: int, epoch_id: int) -> int:
        """Number rows in order, through ranges of it that are sorted apart, and pass them on."""
        self.ordered.write(rows.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).withColumn(
            "place", F.monotonically_increasing_id()), epoch_id)
        placed = self.spark.read.parquet(f"{self.ordered.path}/epoch={epoch_id}").withColumn("range", F.shiftright("place", 33))
        earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
        ranges = placed.groupBy("range").agg(F.count("*").alias("rows"), F.min("place").alias("first")).select(
            "range", "first", "rows", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
        numbered = placed.join(F.broadcast(ranges.drop("rows")), "range").withColumn(
            "record_id", F.col("place") - F.col("first") + F.col("start") + next_id)
        self.hand_on(numbered.drop("range", "first", "start", "place", "feed_partition"), epoch_id)
        return placed.count()

    def finish(self) -> None:
        """Hand on what still waits when the feed has ended for good."""
        state = self.reached.read(self.spark)
        if state is None:
            return
        last = state.agg(F.max("epoch")).first()[0]
        next_id = state.where(F.col("epoch") == last).agg(F.max("next_id")).first()[0] or 0
        self._hand_on(self.spark.read.parquet(f"{self.waiting.path}/epoch={last}"), next_id, last + 1)
