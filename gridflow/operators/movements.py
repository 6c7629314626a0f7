"""Where bees are and how they move between squares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gridflow.config import DEFAULT_K
from gridflow.functions.lines import is_uuid
from gridflow.operators.travellers import square_counts

# A bee's landings are put in order within periods of this length, then across them.
PERIOD_SECONDS = 3600


def locate_bees(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """bee_id, last_ts, last_square_id: each bee's latest landing in the archive or on the feed.

    ``archive`` holds usable landings (copies don't matter), ``feed``
    accepted lines. Of landings at the same time, one on the feed counts as
    the later, then the one with the larger ``record_id`` or ``seq``. The
    maximum is combined before the shuffle, so a bee sends one row per task.
    """
    def landings(rows: DataFrame, live: bool, order: str) -> DataFrame:
        latest = F.struct("ts", F.lit(live).alias("live"), F.col(order).alias("arrival"), "square_id")
        return rows.select("bee_id", latest.alias("landing"))

    return (landings(archive, False, "seq").unionByName(landings(feed, True, "record_id"))
            .groupBy("bee_id").agg(F.max("landing").alias("last"))
            .select("bee_id", F.col("last.ts").alias("last_ts"), F.col("last.square_id").alias("last_square_id")))


def flights_between_squares(usable: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """from_square_id, to_square_id, flights, bees: flights from each square to each other.

    A flight joins two successive landings of a bee, by ``ts`` and then
    ``seq``; it may end where it began. Copies of a landing stand side by side
    in that order and are passed over. Landings are ordered within periods, and
    the first and last of each period are then linked, so no task holds all
    landings of a busy bee.
    """
    by_time = Window.partitionBy("bee_id", "period").orderBy("ts", "seq")
    period = F.floor(F.col("ts") / F.lit(int(period_seconds)))
    ordered = usable.select("bee_id", "ts", "seq", "square_id", period.alias("period")).select(
        "bee_id", "period", "ts", "seq", "square_id",
        F.lag("seq").over(by_time).alias("from_seq"), F.lag("square_id").over(by_time).alias("from_square_id"),
        F.lead("seq").over(by_time).isNull().alias("is_last"))
    # A row for each pair of squares that the bee flew between in the period, or for an end of the period.
    is_first = F.col("from_seq").isNull()
    flown = F.coalesce(F.col("seq") != F.col("from_seq"), F.lit(False))
    summed = ordered.where(is_first | F.col("is_last") | flown).groupBy(
        "bee_id", "period", "from_square_id", F.col("square_id").alias("to_square_id")).agg(
        F.count_if(flown).alias("flights"),
        F.max(F.when(is_first, F.col("square_id"))).alias("first_square"),
        F.max(F.when(F.col("is_last"), F.col("square_id"))).alias("last_square"))
    ends = summed.groupBy("bee_id", "period").agg(
        F.max("first_square").alias("to_square_id"), F.max("last_square").alias("last_square"))
    across = ends.select(
        "bee_id", F.lag("last_square").over(Window.partitionBy("bee_id").orderBy("period")).alias("from_square_id"),
        "to_square_id", F.lit(1).cast("bigint").alias("flights")).where("from_square_id is not null")
    within = summed.where("flights > 0").select("bee_id", "from_square_id", "to_square_id", "flights")
    return (within.unionByName(across)
            .groupBy("from_square_id", "to_square_id", "bee_id").agg(F.sum("flights").alias("flights"))
            .groupBy("from_square_id", "to_square_id")
            .agg(F.sum("flights").alias("flights"), F.count(F.lit(1)).alias("bees")))


def flight_distances(points: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """bee_id, flights, distance and longest_flight of every bee with a usable landing.

    A flight is a straight line between two successive landings, by ``ts`` and
    then ``seq``; copies of a landing are passed over. As for
    :func:`flights_between_squares`, landings are ordered within periods, whose
    ends are then linked, so no task holds all landings of a busy bee.
    """
    def length(x: str, y: str) -> F.Column:
        east, north = F.col("x") - F.col(x), F.col("y") - F.col(y)
        return F.sqrt(east * east + north * north)

    by_time = Window.partitionBy("bee_id", "period").orderBy("ts", "seq")
    ordered = points.withColumn("period", F.floor(F.col("ts") / F.lit(int(period_seconds)))).select(
        "bee_id", "period", "ts", "seq", "x", "y",
        *(F.lag(name).over(by_time).alias(f"from_{name}") for name in ("seq", "x", "y")))
    arrival, point = F.struct("ts", "seq"), F.struct("x", "y")
    within = ordered.groupBy("bee_id", "period").agg(
        F.count_if(F.col("seq") != F.col("from_seq")).alias("flights"), F.sum(length("from_x", "from_y")).alias("distance"),
        F.max(length("from_x", "from_y")).alias("longest"), F.min_by(point, arrival).alias("first"),
        F.max_by(point, arrival).alias("last"))
    before = F.lag("last").over(Window.partitionBy("bee_id").orderBy("period"))
    linked = within.select("*", before["x"].alias("from_x"), before["y"].alias("from_y"), "first.x", "first.y").select(
        "*", length("from_x", "from_y").alias("link"))
    return linked.groupBy("bee_id").agg(
        F.sum(F.col("flights") + F.col("link").isNotNull().cast("bigint")).alias("flights"),
        F.sum(F.coalesce("distance", F.lit(0.0)) + F.coalesce("link", F.lit(0.0))).alias("distance"),
        F.coalesce(F.max(F.greatest("longest", "link")), F.lit(0.0)).alias("longest_flight"))


def respelled_bees(accepted: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """bee_id, spellings, square_count, traveller_spellings of bees whose UUID comes in several letter cases.

    ``bee_id`` is the UUID in lower case, ``square_count`` counts its squares
    over all spellings, and ``traveller_spellings`` counts the spellings that
    are travellers by themselves. Ids that are no UUID take no part.
    """
    visits = accepted.where(is_uuid(F.col("bee_id"))).select("bee_id", "square_id").distinct()
    spellings = (square_counts(visits)
                 .groupBy(F.lower("bee_id").alias("bee_id"))
                 .agg(F.count(F.lit(1)).alias("spellings"),
                      F.count_if(F.col("square_count") > F.lit(k)).alias("traveller_spellings"))
                 .where("spellings > 1"))
    merged = square_counts(visits.select(F.lower("bee_id").alias("bee_id"), "square_id"))
    return spellings.join(merged, "bee_id").select("bee_id", "spellings", "square_count", "traveller_spellings")
