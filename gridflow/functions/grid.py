"""Grid squares and tumbling windows as plain column arithmetic."""

from pyspark.sql import Column, functions as F

from gridflow.config import GridSpec

# Times further than this from 1970, in seconds, have no place: their windows could end beyond 64 bits.
TIME_LIMIT = 1 << 61


def in_time(ts: Column, latest_ts: int | None = None) -> Column:
    """Times whose windows have 64-bit bounds and, if given, that aren't after ``latest_ts``."""
    return ts.between(-TIME_LIMIT, TIME_LIMIT if latest_ts is None else min(TIME_LIMIT, int(latest_ts)))


def in_grid_cells(x: Column, y: Column, grid: GridSpec) -> Column:
    """Integer cell coordinates inside the grid (0..width-1, 0..height-1)."""
    return x.between(0, grid.width - 1) & y.between(0, grid.height - 1)


def in_grid_points(x: Column, y: Column, grid: GridSpec) -> Column:
    """Fractional points inside [0, width) x [0, height); NaN is outside."""
    return (x >= 0) & (x < grid.width) & (y >= 0) & (y < grid.height)


def square_of_cell(x: Column, y: Column, grid: GridSpec) -> Column:
    """Square id of integer cell coordinates: x + width * y."""
    return (x + F.lit(grid.width) * y).cast("int")


def square_of_point(x: Column, y: Column, grid: GridSpec) -> Column:
    """Square id of a fractional point: the square whose bottom-left corner is (floor x, floor y)."""
    return (F.floor(x) + F.lit(grid.width) * F.floor(y)).cast("int")


def window_start(ts: Column, window_seconds: int, origin: Column | int = 0) -> Column:
    """Start of the tumbling window holding ``ts``: origin + floor((ts - origin) / T) * T.

    Exact bigint arithmetic; timestamps before the origin fall in earlier windows.
    """
    t = F.lit(int(window_seconds)).cast("bigint")
    o = origin if isinstance(origin, Column) else F.lit(int(origin)).cast("bigint")
    return (ts - F.pmod(ts - o, t)).cast("bigint")
