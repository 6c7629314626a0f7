"""Raw landing lines: checking, summarising and typing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridflow.config import DEFAULT_GRID, GridSpec
from gridflow.functions.lines import parse_lines

ACCEPTED = "accepted"


def check_landing_lines(lines: DataFrame, grid: GridSpec = DEFAULT_GRID,
                        require_uuid: bool = False) -> DataFrame:
    """record_id, accepted, reason: the first failing check of every record."""
    parsed = parse_lines(lines.select("record_id", "line"), grid, require_uuid)
    return parsed.select("record_id", F.col("reason").isNull().alias("accepted"), "reason")


def rejection_summary(lines: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """outcome, lines: how many records end in each validation outcome.

    A plain grouped count: partial counts are combined map-side, so the
    shuffle carries at most a handful of rows per task.
    """
    return (
        parse_lines(lines.select("line"), grid)
        .select(F.coalesce("reason", F.lit(ACCEPTED)).alias("outcome"))
        .groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))
    )


def parse_landing_lines(lines: DataFrame, grid: GridSpec = DEFAULT_GRID, latest_ts: int | None = None) -> DataFrame:
    """Every record with its typed fields and the first failing check (null when accepted)."""
    return parse_lines(lines.select("record_id", "line"), grid, latest_ts=latest_ts).select(
        "record_id", "line", "bee_id", "ts", "x", "y", "square_id", "reason")


def accepted_lines(lines: DataFrame, grid: GridSpec = DEFAULT_GRID, latest_ts: int | None = None) -> DataFrame:
    """record_id, bee_id, ts, x, y, square_id of each accepted line, repeats included.

    Every window between the first and the last landing is reported by some
    jobs; ``latest_ts`` keeps a line dated far ahead from adding millions.
    """
    return (
        parse_landing_lines(lines, grid, latest_ts)
        .where(F.col("reason").isNull())
        .select("record_id", "bee_id", "ts", "x", "y", "square_id")
    )


class RejectedLinesError(ValueError):
    """Raised by :func:`parse_landings` with ``on_error="fail"`` when a line is rejected."""


def parse_landings(lines: DataFrame, grid: GridSpec = DEFAULT_GRID, on_error: str = "fail") -> DataFrame:
    """Typed landings from raw lines, with a choice of what to do about bad lines.

    ``"drop"``: accepted lines only. ``"flag"``: every line, with ``reason``
    (null when accepted). ``"fail"``: accepted lines, after checking that no
    line was rejected; this runs a job that stops at the first rejected line
    and raises :class:`RejectedLinesError` naming its record and reason.
    """
    if on_error == "drop":
        return accepted_lines(lines, grid)
    if on_error == "flag":
        return parse_landing_lines(lines, grid)
    if on_error != "fail":
        raise ValueError("on_error must be 'fail', 'drop' or 'flag'")
    bad = parse_landing_lines(lines, grid).where(F.col("reason").isNotNull()).select("record_id", "reason").take(1)
    if bad:
        raise RejectedLinesError(f"record {bad[0]['record_id']} rejected: {bad[0]['reason']}")
    return accepted_lines(lines, grid)
