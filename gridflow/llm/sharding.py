"""Records dealt to shards of nearly equal size.

Records are put in the order of a key, a hash of what should stay together. A
sample, in which a record's chance grows with its size, gives splitters that cut
this order into many small ranges of about equal size. The ranges are then measured
exactly, those that are overfull are subdivided, and each shard gets the next
ranges up to its part of the whole.

Only a range that crosses the end of a shard is cut, and equal keys within a range
stay together. A key that alone fills several ranges is spread over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.llm.storage import stored

RANGES_PER_SHARD = 256
# Ranges of large inputs stay below this size, so that each fits a task.
RANGE_BYTES = 1 << 30
SAMPLES_PER_RANGE = 20
# Keys have so many bits, which is what a quantile sketch keeps exactly.
KEY_BITS = 52


def _numbers(values: list, kind: str) -> Column:
    """A constant array of any length."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast(f"array<{kind}>")


def sampled_splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that cut rows (key, size, tie) into about ``ranges`` ranges of equal total size.

    Every ``total / samples`` bytes draw a key once, so a large record may draw
    its key several times. A key that fills several ranges gets a range of its own.
    """
    chance = F.col("size") * (ranges * SAMPLES_PER_RANGE / total)
    draw = F.pmod(F.xxhash64("tie"), F.lit(1 << 20)) / (1 << 20)
    drawn = rows.select("key", F.floor(chance + draw).cast("int").alias("times")).where("times > 0")
    quantiles = _numbers([i / ranges for i in range(1, ranges)], "double")
    found = drawn.select(F.explode(F.array_repeat("key", F.col("times"))).alias("key")).agg(
        F.percentile_approx("key", quantiles, 10 * ranges)).first()[0] or []
    return sorted({*found, *(a + 1 for a, b in zip(found, found[1:]) if a == b)})


def range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters aren't above the key, by binary search."""
    if not splitters:
        return F.lit(0)
    table = _numbers(splitters, "long")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(splitters).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= key, at + step).otherwise(at))


def assign_shards(records: DataFrame, shards: int, size: Column, together: Column) -> DataFrame:
    """record (all columns as a struct), size, shard (from 0) and slot (from 0, without gaps, in each shard).

    ``size`` is a record's size, ``together`` what neighbours should share, such as
    the text that copies have. Every row gets one place, also if it repeats; a null
    size counts as 0 and nulls of ``together`` as equal. The place depends on the
    rows alone. Records are written and shuffled, so give keys and sizes rather
    than texts. An empty table gives an empty result.
    """
    rows = stored(records.select(F.struct("*").alias("record"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
                                 F.shiftrightunsigned(F.xxhash64(together), 64 - KEY_BITS).alias("key"))
                  .withColumn("tie", F.xxhash64("record")), "shard-records")
    count, total = rows.agg(F.count("*"), F.sum("size")).first()
    total = max(1, total or 0)
    ranges = max(shards * RANGES_PER_SHARD, total // RANGE_BYTES)
    ranged = rows.withColumn("range", range_of(F.col("key"), sampled_splitters(rows, total, ranges)))

    # How many times its fair part of all bytes or rows a range holds.
    filled = F.greatest(F.sum("size") * (ranges / total), F.count("*") * (ranges / max(count, ranges)))
    overfull = ranged.groupBy("range").agg(F.ceil(filled).alias("parts")).where("parts > 2")
    part = F.pmod("tie", F.coalesce("parts", F.lit(1)))
    cells = ranged.join(F.broadcast(overfull), "range", "left").withColumn("part", part).drop("parts")

    earlier = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each cell
    starts = cells.groupBy("range", "part").agg(F.sum("size").alias("bytes")).select(
        "range", "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("start"))
    within, same = Window.partitionBy("range", "part").orderBy("key", "tie"), Window.partitionBy("range", "part", "key")
    placed = (cells.withColumn("number", F.row_number().over(within))
              .withColumn("end", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("middle", (F.max("end").over(same) + F.min(F.col("end") - F.col("size")).over(same)) / 2)
              .join(F.broadcast(starts), ["range", "part"]))
    shard = F.least(F.lit(shards - 1), F.floor((F.col("start") + F.col("middle")) * (shards / total))).cast("int")
    placed = stored(placed.select("record", "size", "range", "part", "number", shard.alias("shard")), "shard-places")

    before = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    slots = placed.groupBy("shard", "range", "part").agg(F.count("*").alias("rows"), F.min("number").alias("first")).select(
        "shard", "range", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(F.broadcast(slots), ["shard", "range", "part"]).select(
        "record", "size", "shard", (F.col("number") + F.col("shift")).cast("long").alias("slot"))
