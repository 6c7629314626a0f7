"""Batch jobs that write a table or folder and return what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridflow.config import DEFAULT_GRID, DEFAULT_WINDOW_SECONDS, GridSpec, ensure_checkpoint_dir, fresh_folder
from gridflow.operators import counts, history
from gridflow.operators.landings import format_landings, usable_landings
from gridflow.operators.lines import accepted_lines
from gridflow.operators.records import saveable_travellers
from gridflow.sources.landing_archive import LandingArchive
from gridflow.sources.tables import (
    read_if_written, read_landing_lines, read_landings, read_saved_travellers, read_traveller_records,
)
from gridflow.sources.travellers_table import FolderTravellersTable

HOUR = 3600


def _work(spark: SparkSession, work: str | None, label: str) -> str:
    return (work or fresh_folder(spark, label)).rstrip("/")


# ------------------------------------------------------------ landing lines out

def write_landing_lines(lines: DataFrame, path: str, files: int | None = None, fmt: str = "parquet") -> None:
    """Write lines to a folder in seq order: range-partitioned by seq, sorted within files,
    so reading the files by name replays the landings in arrival order.

    ``fmt="parquet"`` keeps seq, record_key and line; ``fmt="text"`` writes the
    bare CSV lines, one per row, as a sensor feed would carry them. Without
    ``files`` the number of ranges follows ``spark.sql.shuffle.partitions``
    (adaptive execution may merge small ones), so it grows with the cluster.
    A seq that repeats is written once; the ranges bring its copies together.
    The folder must not exist yet; nothing already there is replaced.
    """
    ranged = lines.repartitionByRange(files, "seq") if files else lines.repartitionByRange("seq")
    ordered = ranged.dropDuplicates(["seq"]).sortWithinPartitions("seq")
    if fmt == "text":
        ordered.select("line").write.mode("errorifexists").text(path)
    elif fmt == "parquet":
        ordered.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError("fmt must be 'parquet' or 'text'")


def publish_landings_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Archive landings formatted as unkeyed CSV lines and written to a landing folder in seq order."""
    work = _work(spark, work, "publish-landings")
    write_landing_lines(format_landings(read_landings(spark, folder)), f"{work}/lines")
    return spark.read.parquet(f"{work}/lines")


# ------------------------------------------------------------ backfill

def count_records(dense: DataFrame) -> DataFrame:
    """window_start, record_key and record_value for every square and window of ``dense``."""
    return dense.select("window_start", F.col("square_id").cast("string").alias("record_key"),
                        F.col("landings").cast("string").alias("record_value"))


def write_count_records(records: DataFrame, path: str, span: tuple[int, int] | None = None) -> None:
    """Store count records by hour of window start, replacing earlier output for the same windows.

    Hours inside the new range are replaced whole; in the first and last
    hour, stored windows outside the new range are kept (materialised first
    so the job never reads the files it overwrites). ``span`` is the first and
    last window of the records; without it, the records are computed once more.
    """
    spark = records.sparkSession
    span = span or counts.window_span(records)
    if span is None:
        return
    lo, hi = span
    hour = (F.col("window_start") - F.pmod(F.col("window_start"), F.lit(HOUR))).cast("bigint")
    new = records.withColumn("window_hour", hour)
    stored = read_if_written(spark, path)
    if stored is not None:
        edge_hours = [lo - lo % HOUR, hi - hi % HOUR]
        keep = stored.where(F.col("window_hour").isin(edge_hours)
                            & ((F.col("window_start") < lo) | (F.col("window_start") > hi)))
        ensure_checkpoint_dir(spark)
        keep = keep.select("window_start", "record_key", "record_value", "window_hour").checkpoint(eager=True)
        new = new.unionByName(keep)
    (new.repartition("window_hour").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("window_hour").parquet(path))


def backfill_square_counts_job(spark: SparkSession, folder: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                               grid: GridSpec = DEFAULT_GRID, work: str | None = None) -> DataFrame:
    """Recount every window from the raw lines, late lines included, and store the records."""
    work = _work(spark, work, "backfill-square-counts")
    accepted = accepted_lines(read_landing_lines(spark, folder), grid)
    counted = counts.materialised(counts.landing_counts(accepted, window_seconds))
    span = counts.window_span(counted)
    dense = counts.gap_filled(spark, counted, ["landings"], window_seconds, grid, span)
    write_count_records(count_records(dense), f"{work}/square_counts", span)
    return spark.read.parquet(f"{work}/square_counts").select("window_start", "record_key", "record_value")


# ------------------------------------------------------------ archive and summaries

def merge_feed_into_archive_job(spark: SparkSession, folder: str, grid: GridSpec = DEFAULT_GRID,
                                work: str | None = None) -> DataFrame:
    """The archive as a table with the feed's landings merged in, each once; returns the table.

    Given the same ``work`` again, it merges the feed into the table there.
    """
    archive = LandingArchive(spark, f"{_work(spark, work, 'landing-archive')}/landings")
    if not archive.exists():
        archive.create(read_landings(spark, folder))
    archive.merge(accepted_lines(read_landing_lines(spark, folder), grid))
    return archive.read()


DAILY_SQUARES = "bee_id string, word int, bits bigint, day_start bigint"


def store_daily_squares(usable: DataFrame, path: str) -> None:
    """Add the visited squares of some landings, of whichever days, to the stored days."""
    daily = history.daily_squares(usable)
    daily.repartition("day_start", "word", F.pmod(F.xxhash64("bee_id"), F.lit(64))).write.mode("append").partitionBy(
        "day_start").parquet(path)


def visited_squares_by_day_job(spark: SparkSession, folder: str, grid: GridSpec = DEFAULT_GRID,
                               work: str | None = None) -> DataFrame:
    """Each bee's squares of each day, and how many it has visited so far, from stored days.

    The archive's days are stored first, then those of the feed; neither reads
    the other's landings.
    """
    days = f"{_work(spark, work, 'visited-squares')}/days"
    store_daily_squares(usable_landings(read_landings(spark, folder), grid, dedupe=False), days)
    store_daily_squares(accepted_lines(read_landing_lines(spark, folder), grid), days)
    return history.squares_to_date(spark.read.schema(DAILY_SQUARES).parquet(days))


def roll_up_bee_counts_job(spark: SparkSession, folder: str, grid: GridSpec = DEFAULT_GRID,
                           work: str | None = None) -> DataFrame:
    """Landings and distinct bees of each square by quarter hour, hour and day, the longer ones from the quarter hours."""
    work = _work(spark, work, "bee-counts")
    visits = counts.materialised(history.bee_visits(accepted_lines(read_landing_lines(spark, folder), grid)))
    history.number_bees(visits).write.parquet(f"{work}/bees")
    history.bee_bitmaps(visits, spark.read.parquet(f"{work}/bees")).write.parquet(f"{work}/quarter-hours")
    stored = spark.read.parquet(f"{work}/quarter-hours")
    hour, day = (history.roll_up(stored, seconds) for seconds in (HOUR, history.DAY))
    return history.roll_up(stored, history.QUARTER_HOUR).union(hour).union(day)


# ------------------------------------------------------------ travellers table

def replace_saved_travellers_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Load the table, then replace it with every saveable traveller record, duplicates kept."""
    work = _work(spark, work, "replace-saved-travellers")
    table = FolderTravellersTable(spark, f"{work}/travellers")
    table.create(read_saved_travellers(spark, folder))
    table.replace(saveable_travellers(read_traveller_records(spark, folder)))
    return table.read()


def dedupe_saved_travellers_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Load the table, then keep each bee's earliest stored row so bee ids are unique."""
    work = _work(spark, work, "dedupe-saved-travellers")
    table = FolderTravellersTable(spark, f"{work}/travellers")
    table.create(read_saved_travellers(spark, folder))
    return table.dedupe()
