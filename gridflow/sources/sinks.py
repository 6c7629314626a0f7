"""Sinks that micro-batches write to, idempotently.

:class:`FolderSink` writes each batch into its own ``epoch=<id>`` partition
with overwrite, so a batch that is run again after a failure replaces its
own earlier attempt instead of adding to it. :class:`KafkaSink` publishes
records with Spark's Kafka writer, which is at-least-once: readers of the
topic should deduplicate on the record key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridflow.sources.tables import read_if_written


class FolderSink:
    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._written: set[int] = set()

    def write(self, df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/epoch={int(epoch_id)}")
        self._written.add(int(epoch_id))

    def forget(self, spark: SparkSession, before_epoch: int) -> None:
        """Remove what this object itself has written for batches before ``before_epoch``."""
        context = spark.sparkContext
        for epoch in sorted(e for e in self._written if e < before_epoch):
            path = context._jvm.org.apache.hadoop.fs.Path(f"{self.path}/epoch={epoch}")
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(epoch)

    def read(self, spark: SparkSession, schema=None) -> DataFrame | None:
        """Everything written so far, with the ``epoch`` that wrote each row."""
        return read_if_written(spark, self.path)


class KafkaSink:
    """Publishes ``record_key`` / ``record_value`` columns; other columns become headers."""

    def __init__(self, servers: str, topic: str, **options: str):
        self.servers = servers
        self.topic = topic
        self.options = options

    def write(self, df: DataFrame, epoch_id: int) -> None:
        extra = [c for c in df.columns if c not in ("record_key", "record_value")]
        headers = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value"))
                            for c in extra]) if extra else None
        cols = [F.col("record_key").cast("binary").alias("key"), F.col("record_value").cast("binary").alias("value")]
        if headers is not None:
            cols.append(headers.alias("headers"))
        writer = (df.select(*cols).write.format("kafka")
                  .option("kafka.bootstrap.servers", self.servers).option("topic", self.topic))
        for key, value in self.options.items():
            writer = writer.option(key, value)
        writer.save()


def latest_per_key(published: DataFrame, keys: str | list[str], value_cols: list[str]) -> DataFrame:
    """The last value published for each key (by epoch) from a folder of updates.

    ``max_by`` is a partial aggregate, so keys updated in many batches are
    combined map-side.
    """
    keys = [keys] if isinstance(keys, str) else keys
    latest = F.max_by(F.struct(*value_cols), F.col("epoch")).alias("latest")
    return published.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"latest.{c}").alias(c) for c in value_cols])
