"""The landing archive as a table that the landing feed is merged into.

The table holds ``source`` ('archive' or 'feed'), ``source_id`` (seq or record_id),
``bee_id``, ``ts``, ``x`` and ``y``. A bee lands on a square at most once a second, so
a line whose bee, second and square are there already is a line sent again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridflow.sources.tables import read_if_written

SCHEMA = "source string, source_id bigint, bee_id string, ts bigint, x double, y double"


class LandingArchive:
    """A merged archive in parquet files under ``path``; merging only adds files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def exists(self) -> bool:
        return read_if_written(self.spark, self.path) is not None

    def create(self, landings: DataFrame) -> None:
        """Start with all rows of a typed archive, rows of equal seq once, usable or not."""
        landings.distinct().select(F.lit("archive").alias("source"), F.col("seq").alias("source_id"),
                                   "bee_id", "ts", "x", "y").write.parquet(self.path)

    def merge(self, accepted: DataFrame) -> None:
        """Add the accepted lines that aren't there yet, of repeated ones that with the smallest record_id.

        Merging lines again adds nothing, so a merge that failed can be repeated.
        """
        first = accepted.groupBy("bee_id", "ts", "x", "y").agg(F.min("record_id").alias("source_id"))
        there = self.read().select("bee_id", "ts", F.floor("x").alias("x"), F.floor("y").alias("y"))
        first.join(there, ["bee_id", "ts", "x", "y"], "left_anti").select(
            F.lit("feed").alias("source"), "source_id", "bee_id", "ts", F.col("x").cast("double").alias("x"),
            F.col("y").cast("double").alias("y")).write.mode("append").parquet(self.path)
