"""The travellers table: id, bee_id, square_count.

Two backends share one interface:

* :class:`FolderTravellersTable` keeps the table as parquet files in a
  folder. It needs nothing beyond Spark.
* :class:`JdbcTravellersTable` keeps it in a database table reached over
  JDBC. The table must exist and generate its ids (in PostgreSQL
  ``id SERIAL PRIMARY KEY``); the driver jar must be on the classpath.

``insert_new`` is the idempotent merge: it inserts each bee that has no
stored row yet, once, with the count of its first record, and leaves stored
rows alone. Because it anti-joins against what is stored, running it again
for the same records inserts nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from gridflow.operators.records import dedupe_saved_travellers, first_record_per_bee
from gridflow.sources.tables import read_if_written

COLUMNS = ["id", "bee_id", "square_count"]
SCHEMA = "id bigint, bee_id string, square_count bigint"


def _with_new_ids(rows: DataFrame, after_id: int) -> DataFrame:
    """Unique ids above ``after_id``; not dense, and not fixed across runs."""
    return rows.select(
        (F.lit(int(after_id) + 1) + F.monotonically_increasing_id()).cast("bigint").alias("id"),
        "bee_id", F.col("square_count").cast("bigint").alias("square_count"))


class FolderTravellersTable:
    """The travellers table as parquet files under ``path``.

    Replacing or deduplicating the table writes a new version in a folder of
    its own, and then names it in ``versions``; readers see the version named
    last, so they never see a half-written one. Inserts add files to the
    current version. No write removes anything.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _current(self) -> Row | None:
        """version and folder of the current version."""
        versions = read_if_written(self.spark, f"{self.path}/versions")
        return None if versions is None else versions.orderBy(F.desc("version")).first()

    def exists(self) -> bool:
        return self._current() is not None

    def _rows(self, current: Row) -> DataFrame:
        return self.spark.read.schema(SCHEMA).parquet(f"{self.path}/{current.folder}")

    def read(self) -> DataFrame:
        current = self._current()
        return self.spark.createDataFrame([], SCHEMA) if current is None else self._rows(current)

    def create(self, rows: DataFrame) -> None:
        """Make ``rows``, with the ids they have, the table's content."""
        self._create(rows, self._current())

    def _create(self, rows: DataFrame, current: Row | None) -> Row:
        folder = f"rows-{uuid.uuid4().hex}"
        rows.select(*COLUMNS).write.parquet(f"{self.path}/{folder}")
        named = Row(version=0 if current is None else current.version + 1, folder=folder)
        (self.spark.createDataFrame([named], "version bigint, folder string").coalesce(1)
         .write.mode("append").parquet(f"{self.path}/versions"))
        return named

    def replace(self, saveable: DataFrame) -> None:
        """Drop all rows and store one row per saveable record, duplicates kept."""
        self.create(_with_new_ids(saveable.select("bee_id", "square_count"), 0))

    def insert_new(self, saveable: DataFrame) -> None:
        """Insert bees with no stored row, each once; a repeated call finds them stored.

        The stored bee ids are read once, and the ids once for the largest.
        """
        current = self._current()
        if current is None:
            current = self._create(self.spark.createDataFrame([], SCHEMA), None)
        stored = self._rows(current)
        fresh = first_record_per_bee(saveable).join(stored.select("bee_id"), "bee_id", "left_anti")
        top = stored.agg(F.max("id").alias("m")).first()["m"]
        _with_new_ids(fresh, top or 0).write.mode("append").parquet(f"{self.path}/{current.folder}")

    def dedupe(self) -> DataFrame:
        """Keep each bee's stored row with the smallest id, as a new version; returns the kept rows."""
        current = self._current()
        if current is None:
            return self.read()
        return self._rows(self._create(dedupe_saved_travellers(self._rows(current)), current))


def merge_statement(table: str, staging: str) -> str:
    """Standard SQL that inserts the staged bees without a row in ``table``, in one step."""
    return (f"MERGE INTO {table} t USING {staging} s ON t.bee_id = s.bee_id "
            "WHEN NOT MATCHED THEN INSERT (bee_id, square_count) VALUES (s.bee_id, s.square_count)")


class JdbcTravellersTable:
    """The same operations against a JDBC table (not exercised without a database).

    New travellers are written to the table ``<table>_staging``, from which one
    ``MERGE`` (in PostgreSQL from version 15) takes those that are new. A failure
    leaves the travellers table as it was, and a repeated batch inserts nothing.
    Give each query that saves travellers a ``staging`` table of its own.
    """

    def __init__(self, spark: SparkSession, url: str, table: str = "longdistancetravellers",
                 properties: dict[str, str] | None = None, batch_size: int = 10_000, staging: str | None = None):
        self.spark = spark
        self.url = url
        self.table = table
        self.staging = staging or f"{table}_staging"
        self.properties = dict(properties or {})
        self.properties.setdefault("batchsize", str(batch_size))

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties).select(*COLUMNS)

    def replace(self, saveable: DataFrame) -> None:
        saveable.select("bee_id", "square_count").write.option("truncate", "true").jdbc(
            self.url, self.table, mode="overwrite", properties=self.properties)

    def insert_new(self, saveable: DataFrame) -> None:
        first_record_per_bee(saveable).select("bee_id", "square_count").write.option("truncate", "true").jdbc(
            self.url, self.staging, mode="overwrite", properties=self.properties)
        self._execute(merge_statement(self.table, self.staging))

    def _execute(self, statement: str) -> None:
        java = self.spark.sparkContext._jvm
        settings = java.java.util.Properties()
        for key, value in self.properties.items():
            settings.setProperty(key, value)
        connection = java.java.sql.DriverManager.getConnection(self.url, settings)
        try:
            connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()
