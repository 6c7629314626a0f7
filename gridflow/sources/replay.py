"""Recorded rows written so that a file stream reads them in the order of their arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def write_in_order(rows: DataFrame, order_col: str, folder: str, parts: int) -> None:
    """Write ``rows`` to ``parts`` files ``part-<number>.parquet`` in new ``folder``, one after the other.

    A file stream takes files by their age. The parts hold about equally many
    rows and don't overlap in ``order_col``; each is written by one task.
    """
    shares = [number / parts for number in range(1, parts)]
    splits = rows.agg(F.percentile_approx(order_col, shares)).first()[0] or [] if shares else []
    bounds = [None, *splits, None]
    for number, (after, last) in enumerate(zip(bounds, bounds[1:])):
        part = rows
        if after is not None:
            part = part.where(F.col(order_col) > F.lit(after))
        if last is not None:
            part = part.where(F.col(order_col) <= F.lit(last))
        part.coalesce(1).write.parquet(f"{folder}/part-{number:04d}.parquet")
