"""Traveller records and the travellers table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridflow.functions.codec import decode_int64


def decode_travellers(records: DataFrame) -> DataFrame:
    """record_id, bee_id, square_count, saveable for every traveller record.

    square_count is the 8-byte big-endian value, null for tombstones and
    values of any other length. A record is saveable when its key is
    non-empty and its count readable.
    """
    count = decode_int64(F.col("record_value"))
    saveable = F.coalesce(F.length("record_key") > 0, F.lit(False)) & count.isNotNull()
    return records.select(
        "record_id", F.col("record_key").alias("bee_id"),
        count.alias("square_count"), saveable.alias("saveable"))


def saveable_travellers(records: DataFrame) -> DataFrame:
    """record_id, bee_id, square_count of the saveable records only."""
    return decode_travellers(records).where("saveable").drop("saveable")


def first_record_per_bee(saveable: DataFrame) -> DataFrame:
    """bee_id, square_count of each bee's first saveable record by record_id."""
    return saveable.groupBy("bee_id").agg(F.min_by("square_count", "record_id").alias("square_count"))


def dedupe_saved_travellers(saved: DataFrame) -> DataFrame:
    """One row per bee: its stored row with the smallest id, unchanged."""
    return saved.groupBy("bee_id").agg(
        F.min("id").alias("id"), F.min_by("square_count", "id").alias("square_count")
    ).select("id", "bee_id", "square_count")
