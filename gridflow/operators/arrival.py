"""Lateness in arrival order, the way a live window counter sees it.

A live counter keeps one window open: the latest window any landing so far
has opened. A landing is *late* when a landing that arrived before it (a
smaller arrival order) already belongs to a later window; the counter has
closed the landing's window and cannot count it.

With an allowed lateness of L seconds, a window stays open until a landing
arrives that is dated L seconds or more after the window's end, so several
windows are open at once. A landing dated ``ts`` therefore closes the windows
before the one that holds ``ts - L``, its *reach*.

Doing this with a running maximum over all rows in arrival order would need
a global sort. Instead the work is split by window, whose number depends on
the time span and T, not on the number of landings:

1. ``first_order(w)``: the earliest arrival in each window (one partial
   aggregate over the rows).
2. ``close_order(w)``: the earliest arrival whose reach is a *later* window, a
   suffix minimum over the window table, computed blockwise (windows are grouped in
   blocks of ``BLOCK_WINDOWS`` consecutive window starts; a block holds at
   most that many windows, so no block can be skewed).
3. A row is late exactly when its order exceeds ``close_order`` of its
   window: a hash join of rows to the window table on ``window_start``,
   broadcast when the window count is under a checked limit.
4. For late rows, the window that was open on arrival is the largest ``w``
   with ``min(first_order of windows >= w) < order``. That function of
   ``w`` is monotone, so it is an as-of lookup, done with splits taken from
   the window blocks and a broadcast join on the split bucket.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, functions as F

from gridflow.config import ensure_checkpoint_dir

# Consecutive window starts per scan block.
BLOCK_WINDOWS = 1024
# Window tables up to this many rows are broadcast; larger ones are shuffle-joined.
BROADCAST_WINDOW_LIMIT = 2_000_000


def _maybe_broadcast(small: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(small) if rows <= BROADCAST_WINDOW_LIMIT else small


def window_close_orders(rows: DataFrame, order_col: str, window_seconds: int,
                        lateness_seconds: int = 0) -> tuple[DataFrame, int]:
    """(window_start, first_order, last_order, last_ts, close_order, next_order) of every window present, and their count.

    ``next_order`` is the earliest arrival in any strictly later window and
    ``close_order`` the earliest that closes the window (null for windows that
    stay open); without allowed lateness they are the same. The result is
    checkpointed: it is small and used by several joins.
    """
    firsts = rows.groupBy("window_start").agg(F.min(order_col).alias("first_order"), F.max(order_col).alias("last_order"),
                                               F.max("ts").alias("last_ts"))
    if lateness_seconds:
        # window_start is on the window grid, whatever its origin, and so is the reach.
        reach = F.col("window_start") - F.lit(int(window_seconds)) * F.ceil(
            (F.lit(int(lateness_seconds)) - F.col("ts") + F.col("window_start")) / F.lit(int(window_seconds)))
        reaches = rows.groupBy(reach.cast("bigint").alias("window_start")).agg(F.min(order_col).alias("reach_order"))
        firsts = firsts.join(reaches, "window_start", "full_outer")
    else:
        firsts = firsts.withColumn("reach_order", F.col("first_order"))
    block = F.floor(F.col("window_start") / F.lit(int(window_seconds) * BLOCK_WINDOWS)).cast("bigint")
    firsts = firsts.withColumn("block", block)

    later_in_block = (Window.partitionBy("block").orderBy(F.col("window_start").desc())
                      .rowsBetween(Window.unboundedPreceding, -1))
    later_blocks = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    orders = {"close_order": "reach_order", "next_order": "first_order"}
    in_block = firsts.select("*", *(F.min(of).over(later_in_block).alias(f"{name}_in_block") for name, of in orders.items()))
    blocks = firsts.groupBy("block").agg(*(F.min(of).alias(of) for of in orders.values()))
    after = blocks.select("block", *(F.min(of).over(later_blocks).alias(f"{name}_after") for name, of in orders.items()))

    closes = in_block.join(after, "block").where("first_order is not null").select(
        "window_start", "first_order", "last_order", "last_ts",
        *(F.least(f"{name}_in_block", f"{name}_after").alias(name) for name in orders))
    ensure_checkpoint_dir(rows.sparkSession)
    closes = closes.checkpoint(eager=True)
    return closes, closes.count()


def flag_late(rows: DataFrame, order_col: str, window_seconds: int, carry_open: int | None = None,
              lateness_seconds: int = 0) -> tuple[DataFrame, DataFrame, int]:
    """Rows with an ``is_late`` column, plus the window table and its size.

    ``rows`` needs ``ts``, ``window_start`` and ``order_col``. ``carry_open`` is
    the first window still open before these rows arrived (for micro-batches of
    a stream); rows in an earlier window are late whatever their order.
    """
    closes, n_windows = window_close_orders(rows, order_col, window_seconds, lateness_seconds)
    joined = rows.join(_maybe_broadcast(closes.select("window_start", "close_order"), n_windows),
                       "window_start", "left")
    late = F.coalesce(F.col(order_col) > F.col("close_order"), F.lit(False))
    if carry_open is not None:
        late = late | (F.col("window_start") < F.lit(int(carry_open)))
    return joined.withColumn("is_late", late).drop("close_order"), closes, n_windows


def open_window_at_arrival(late_rows: DataFrame, closes: DataFrame, n_windows: int,
                           order_col: str, window_seconds: int,
                           carry_open: int | None = None) -> DataFrame:
    """Adds ``open_window_start``: the latest window opened by any earlier arrival.

    For window w let g(w) = min(first_order of windows >= w); g grows with w,
    and the open window for an arrival with order s is max{w : g(w) < s}.
    The steps (g, w) are bucketed by splits taken from the blocks of
    ``BLOCK_WINDOWS`` windows, so a bucket holds a bounded number of steps;
    each late row looks up only its own bucket, plus the last step of the
    bucket before it.
    """
    steps = (
        closes.select("window_start",
                      F.least("first_order", "next_order").alias("g"))
        .groupBy("g").agg(F.max("window_start").alias("w"))
    )
    block = F.floor(F.col("w") / F.lit(int(window_seconds) * BLOCK_WINDOWS))
    split_rows = steps.groupBy(block.alias("b")).agg(F.min("g").alias("split")).select("split").collect()
    splits = sorted({float(r["split"]) for r in split_rows})
    bucketizer = Bucketizer(
        splits=[float("-inf")] + splits + [float("inf")],
        inputCol="key_d", outputCol="bucket_d", handleInvalid="keep")

    def bucketed(df: DataFrame, key: str) -> DataFrame:
        out = bucketizer.transform(df.withColumn("key_d", F.col(key).cast("double")))
        return out.withColumn("bucket", F.col("bucket_d").cast("int")).drop("key_d", "bucket_d")

    step_struct = F.struct(F.col("g"), F.col("w"))
    by_bucket = bucketed(steps, "g").groupBy("bucket")
    # One row per bucket goes through this window, not the steps.
    lasts = by_bucket.agg(F.max(step_struct).alias("last"))
    before = lasts.select("bucket", F.lag("last").over(Window.orderBy("bucket")).alias("before"))
    buckets = by_bucket.agg(F.collect_list(step_struct).alias("steps")).join(before, "bucket").select(
        "bucket", F.when(F.col("before").isNull(), F.col("steps"))
        .otherwise(F.concat(F.array("before"), F.col("steps"))).alias("steps"))
    looked_up = bucketed(late_rows, order_col).join(
        _maybe_broadcast(buckets, n_windows), "bucket", "left")
    order = F.col(order_col)
    found: Column = F.array_max(F.transform(
        F.filter(F.coalesce(F.col("steps"), F.array().cast("array<struct<g:bigint,w:bigint>>")),
                 lambda s: s["g"] < order),
        lambda s: s["w"]))
    if carry_open is not None:
        found = F.greatest(found, F.lit(int(carry_open)).cast("bigint"))
    return looked_up.withColumn("open_window_start", found.cast("bigint")).drop("bucket", "steps")
