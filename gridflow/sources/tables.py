"""Batch readers for the parquet tables of a data folder.

Each reader selects its columns explicitly so that column pruning reaches the
parquet scan (``ReadSchema``) and later filters are pushed into it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet files under ``path``, or None if nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed landing archive: seq, bee_id, ts, x, y."""
    return read_table(spark, folder, "landings").select("seq", "bee_id", "ts", "x", "y")


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw landing records: record_id, received_at, record_key, line."""
    return read_table(spark, folder, "landing_lines").select("record_id", "received_at", "record_key", "line")


def read_traveller_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw traveller records: record_id, received_at, record_key, record_value."""
    return read_table(spark, folder, "traveller_records").select(
        "record_id", "received_at", "record_key", "record_value")


def read_saved_travellers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the travellers table: id, bee_id, square_count."""
    return read_table(spark, folder, "saved_travellers").select("id", "bee_id", "square_count")
