"""Summaries that are stored once and merged later, without the landings they come from.

* Each bee's visited squares of a day, as bit sets: bit ``square % 64`` of the
  row for ``word = square / 64``. They merge by "or".
* Landings and bees of each square by quarter hour. Bees are numbered once, and a
  bitmap holds the numbers that were there, so longer periods have exact counts of
  distinct bees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gridflow.functions.grid import window_start

DAY = 86400
WORD_BITS = 64
QUARTER_HOUR = 900


# ---------------------------------------------------------------- visited squares

def daily_squares(usable: DataFrame) -> DataFrame:
    """bee_id, day_start, word and bits: the squares that each bee landed on each day."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("square_id") % WORD_BITS)
    return (usable.select("bee_id", window_start(F.col("ts"), DAY).alias("day_start"),
                          F.floor(F.col("square_id") / WORD_BITS).cast("int").alias("word"), bit.alias("bit"))
            .groupBy("bee_id", "day_start", "word").agg(F.bit_or("bit").alias("bits")))


def merge_daily_squares(daily: DataFrame) -> DataFrame:
    """One row for each bee, day and word, where ``daily`` has several, as when a day came in parts."""
    return daily.groupBy("bee_id", "day_start", "word").agg(F.bit_or("bits").alias("bits"))


def squares_to_date(daily: DataFrame) -> DataFrame:
    """bee_id, day_start, squares, new_squares and squares_to_date from stored days.

    ``squares`` are those of the day in ascending order, ``new_squares`` counts
    those not visited on an earlier day. A bee has at most one row for each day
    and word, whatever its landings.
    """
    earlier = Window.partitionBy("bee_id", "word").orderBy("day_start").rowsBetween(Window.unboundedPreceding, -1)
    known = F.coalesce(F.bit_or("bits").over(earlier), F.lit(0))
    squares = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(WORD_BITS - 1)), lambda i: F.getbit("bits", i) == 1),
        lambda i: (F.col("word") * WORD_BITS + i).cast("int"))
    by_day = merge_daily_squares(daily).select(
        "bee_id", "day_start", squares.alias("squares"),
        F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(known))).cast("bigint").alias("new")).groupBy(
        "bee_id", "day_start").agg(F.array_sort(F.flatten(F.collect_list("squares"))).alias("squares"),
                                   F.sum("new").alias("new_squares"))
    so_far = Window.partitionBy("bee_id").orderBy("day_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_day.withColumn("squares_to_date", F.sum("new_squares").over(so_far))


# ---------------------------------------------------------------- bees by period

def bee_visits(usable: DataFrame, period_seconds: int = QUARTER_HOUR) -> DataFrame:
    """period_start, square_id, bee_id and landings: one row for each bee, period and square."""
    return usable.groupBy(window_start(F.col("ts"), period_seconds).alias("period_start"), "square_id", "bee_id").agg(
        F.count("*").alias("landings"))


def number_bees(bees: DataFrame) -> DataFrame:
    """bee_id and number of each different bee. Store the result: computed again, it may differ."""
    return bees.select("bee_id").distinct().select("bee_id", F.monotonically_increasing_id().alias("number"))


def bee_bitmaps(visits: DataFrame, numbers: DataFrame) -> DataFrame:
    """period_start, square_id, bucket, landings and bees: bitmaps over the bees' numbers, in buckets of fixed size."""
    return visits.join(numbers, "bee_id").groupBy(
        "period_start", "square_id", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.sum("landings").alias("landings"), F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bees"))


def roll_up(stored: DataFrame, period_seconds: int) -> DataFrame:
    """period_seconds, period_start, square_id, landings and bees of periods made of whole stored ones."""
    merged = stored.groupBy(window_start(F.col("period_start"), period_seconds).alias("period_start"), "square_id", "bucket").agg(
        F.sum("landings").alias("landings"), F.bitmap_or_agg("bees").alias("bees"))
    return merged.groupBy("period_start", "square_id").agg(
        F.sum("landings").alias("landings"), F.sum(F.bitmap_count("bees")).alias("bees")).select(
        F.lit(int(period_seconds)).alias("period_seconds"), "period_start", "square_id", "landings", "bees")
