"""Column expressions shared by the operators (JVM-side, codegen-friendly)."""

from gridflow.functions.codec import decode_int64, encode_int64
from gridflow.functions.grid import square_of_cell, square_of_point, in_grid_cells, in_grid_points, window_start
from gridflow.functions.lines import format_line, is_uuid, parse_lines

__all__ = [
    "decode_int64", "encode_int64", "square_of_cell", "square_of_point", "in_grid_cells",
    "in_grid_points", "window_start", "format_line", "is_uuid", "parse_lines",
]
