"""How well the landing feed works, hour by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridflow.config import DEFAULT_GRID, GridSpec
from gridflow.functions.lines import parse_lines
from gridflow.operators.counts import materialised

HOUR = 3600


def feed_health(lines: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """hour_start, lines, rejected, bees, median_delay, p99_delay and max_delay of each hour of receipt.

    A delay is the time from an accepted line's landing to its receipt, in whole
    seconds. The lines are parsed once and reduced to one row for each hour, bee
    and delay; exact percentiles come from the number of lines of each delay.
    """
    received = F.unix_seconds("received_at")
    parsed = parse_lines(lines.select("received_at", "line"), grid)
    accepted = F.col("reason").isNull()
    grouped = materialised(parsed.groupBy(
        (received - F.pmod(received, F.lit(HOUR))).alias("hour_start"), accepted.alias("accepted"),
        F.when(accepted, received - F.col("ts")).alias("delay"), F.when(accepted, F.col("bee_id")).alias("bee_id"))
        .agg(F.count("*").alias("lines")))
    totals = grouped.groupBy("hour_start").agg(
        F.sum("lines").alias("lines"), F.sum(F.when(F.col("accepted"), 0).otherwise(F.col("lines"))).alias("rejected"))
    bees = (grouped.where("accepted").select("hour_start", "bee_id").distinct()
            .groupBy("hour_start").agg(F.count("*").alias("bees")))

    by_delay = grouped.where("accepted").groupBy("hour_start", "delay").agg(F.sum("lines").alias("lines"))
    hour = Window.partitionBy("hour_start")
    ranked = by_delay.select("hour_start", "delay", F.sum("lines").over(hour.orderBy("delay")).alias("up_to"),
                             F.sum("lines").over(hour).alias("of"))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("of") * percent, F.col("delay")))

    delays = ranked.groupBy("hour_start").agg(percentile(50).alias("median_delay"), percentile(99).alias("p99_delay"),
                                              F.max("delay").alias("max_delay"))
    return totals.join(bees, "hour_start", "left").join(delays, "hour_start", "left").select(
        "hour_start", "lines", "rejected", F.coalesce("bees", F.lit(0)).cast("bigint").alias("bees"),
        "median_delay", "p99_delay", "max_delay")
