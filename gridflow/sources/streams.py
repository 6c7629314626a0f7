"""Streaming sources: folders of parquet files and Kafka topics.

A folder source picks up new files as they land; ``max_files_per_trigger``
bounds a micro-batch. ``name`` selects one table out of a shared folder: the
files ``<name>*.parquet``, or the part files in folders of such names.

The Kafka readers map a topic onto the same columns as the tables. They need
the ``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridflow import schemas


def read_folder_stream(spark: SparkSession, folder: str, schema, name: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder if name is None else f"{folder.rstrip('/')}/{name}*.parquet")


def landings_stream(spark: SparkSession, folder: str, name: str | None = "landings",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    return read_folder_stream(spark, folder, schemas.LANDINGS, name, max_files_per_trigger)


def landing_lines_stream(spark: SparkSession, folder: str, name: str | None = "landing_lines",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    return read_folder_stream(spark, folder, schemas.LANDING_LINES, name, max_files_per_trigger)


def traveller_records_stream(spark: SparkSession, folder: str, name: str | None = "traveller_records",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    return read_folder_stream(spark, folder, schemas.TRAVELLER_RECORDS, name, max_files_per_trigger)


def kafka_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """A topic read from its earliest offset."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def kafka_landing_lines(spark: SparkSession, servers: str, topic: str = "events", **options: str) -> DataFrame:
    """The landing topic as landing lines.

    ``record_id`` is the offset, which is the arrival order within a
    ``feed_partition`` only; :class:`gridflow.streaming.partitions.ArrivalOrder`
    gives several partitions one order. The key and value are read as UTF-8 text.
    """
    return kafka_stream(spark, servers, topic, **options).select(
        F.col("offset").alias("record_id"),
        F.col("partition").alias("feed_partition"),
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("line"),
    )


def kafka_traveller_records(spark: SparkSession, servers: str, topic: str = "long-distance-travellers",
                            **options: str) -> DataFrame:
    """The traveller topic as traveller records (text key, 8-byte value).

    The topic may hold a record twice; :func:`gridflow.streaming.once.first_per_key`
    passes each traveller on once.
    """
    return kafka_stream(spark, servers, topic, **options).select(
        F.col("offset").alias("record_id"),
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").alias("record_value"),
    )
