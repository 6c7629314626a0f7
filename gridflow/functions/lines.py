"""The landing line format ``bee_id,ts,x,y``: parsing, checking and formatting.

A line is accepted when, after trailing commas are removed, it has exactly
four comma-separated fields (quotes mean nothing), fields 2-4 are base-10
integers once spaces, tabs and carriage returns around them are trimmed
(leading zeros and a sign allowed), and x, y lie on the grid. The bee id is
field 1 exactly as written. A time too large for a window with 64-bit bounds
counts as no integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gridflow.config import GridSpec
from gridflow.functions.grid import in_grid_cells, in_time, square_of_cell

# Characters trimmed around numeric fields.
NUMBER_PADDING = " \t\r"
# A base-10 integer with an optional sign; \z so a trailing newline is not accepted.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An 8-4-4-4-12 hexadecimal UUID, either case, nothing around it.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Rejection reasons, in the order the checks run.
FIELD_COUNT = "field_count"
NOT_INTEGER = "not_integer"
OUT_OF_GRID = "out_of_grid"
BAD_ID = "bad_id"
MISSING = "missing"


def is_uuid(value: Column) -> Column:
    return F.coalesce(value.rlike(UUID_PATTERN), F.lit(False))


def _once(df: DataFrame, keep: list[str], *columns: Column) -> DataFrame:
    """Project ``columns`` so that later expressions reuse them instead of recomputing them.

    The columns come out of a one-row ``inline`` generator. Catalyst folds
    plain projections into their consumers, and pushes filters down through
    them, which would repeat the line split and the field checks in every
    branch of the reason; it cannot move a filter on generated columns below
    the generator.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def parse_lines(df: DataFrame, grid: GridSpec, require_uuid: bool = False, line_col: str = "line",
                latest_ts: int | None = None) -> DataFrame:
    """Adds ``bee_id, ts, x, y, square_id, reason`` (null reason = accepted) to ``df``.

    With ``latest_ts``, lines dated after it count as having no integer time.

    Each piece (the split, each trimmed field, each integer check) is
    computed once per line, in three generator-separated stages.
    """
    keep = [c for c in df.columns if c not in ("bee_id", "ts", "x", "y", "square_id", "reason")]
    line = F.col(line_col)
    fields = F.split(F.rtrim(line, F.lit(",")), ",", -1)
    split = _once(df, keep, fields.alias("_fields"))
    trimmed = _once(
        split, keep,
        (line.isNotNull() & F.coalesce(F.size("_fields") == 4, F.lit(False))).alias("_four"),
        F.try_element_at("_fields", F.lit(1)).alias("bee_id"),
        *[F.btrim(F.try_element_at("_fields", F.lit(i)), F.lit(NUMBER_PADDING)).alias(f"_t{i}") for i in (2, 3, 4)],
    )
    checked = _once(
        trimmed, keep, F.col("_four"), F.col("bee_id"),
        *[F.coalesce(F.col(f"_t{i}").rlike(INTEGER_PATTERN), F.lit(False)).alias(f"_ok{i}") for i in (2, 3, 4)],
        *[F.col(f"_t{i}").try_cast("bigint").alias(f"_n{i}") for i in (2, 3, 4)],
    )
    ts = F.when(F.col("_ok2"), F.col("_n2"))
    x = F.when(F.col("_ok3"), F.col("_n3"))
    y = F.when(F.col("_ok4"), F.col("_n4"))
    reason = (
        F.when(~F.col("_four"), F.lit(FIELD_COUNT))
        .when(~(F.col("_ok2") & F.col("_ok3") & F.col("_ok4")) | ~F.coalesce(in_time(F.col("_n2"), latest_ts), F.lit(False)),
              F.lit(NOT_INTEGER))
        .when(~F.coalesce(in_grid_cells(x, y, grid), F.lit(False)), F.lit(OUT_OF_GRID))
    )
    if require_uuid:
        reason = reason.when(~is_uuid(F.col("bee_id")), F.lit(BAD_ID))
    return _once(
        checked, keep, F.col("bee_id"), ts.alias("ts"), x.cast("int").alias("x"), y.cast("int").alias("y"),
        square_of_cell(x, y, grid).alias("square_id"), reason.alias("reason"),
    )


def format_line(bee_id: Column, ts: Column, x: Column, y: Column) -> Column:
    """``bee_id,ts,floor(x),floor(y)`` in plain decimal; null if any part is null.

    ``concat`` (not ``concat_ws``) so that a null never silently shifts fields.
    """
    return F.concat(
        bee_id, F.lit(","),
        ts.cast("bigint").cast("string"), F.lit(","),
        F.floor(x).cast("bigint").cast("string"), F.lit(","),
        F.floor(y).cast("bigint").cast("string"),
    )
