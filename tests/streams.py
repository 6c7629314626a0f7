"""Builders for small stream inputs: one parquet file per micro-batch, in order."""

from __future__ import annotations

import os
import time
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

LANDINGS = pa.schema([("seq", pa.int64()), ("bee_id", pa.string()), ("ts", pa.int64()),
                      ("x", pa.float64()), ("y", pa.float64())])
LINES = pa.schema([("record_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")),
                   ("record_key", pa.string()), ("line", pa.string())])
RECORDS = pa.schema([("record_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")),
                     ("record_key", pa.string()), ("record_value", pa.binary())])
SAVED = pa.schema([("id", pa.int64()), ("bee_id", pa.string()), ("square_count", pa.int64())])


def _write(folder: str, name: str, index: int | None, schema: pa.Schema, rows: list[tuple]) -> None:
    os.makedirs(folder, exist_ok=True)
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, columns)}, schema=schema)
    file_name = f"{name}.parquet" if index is None else f"{name}-{index:04d}.parquet"
    pq.write_table(table, os.path.join(folder, file_name))
    time.sleep(0.05)


def landing_batches(folder: str, batches: list[list[tuple]], start: int = 0) -> None:
    """Each batch is a list of (seq, bee_id, ts, x, y)."""
    for i, rows in enumerate(batches):
        _write(folder, "landings", start + i, LANDINGS, rows)


def line_batches(folder: str, batches: list[list[str]], start: int = 0, first_id: int = 1) -> int:
    """Each batch is a list of raw lines; record ids ascend across batches. Returns the next id."""
    rid = first_id
    for i, lines in enumerate(batches):
        rows = []
        for line in lines:
            rows.append((rid, datetime.fromtimestamp(rid, tz=timezone.utc), None, line))
            rid += 1
        _write(folder, "landing_lines", start + i, LINES, rows)
    return rid


def record_batches(folder: str, batches: list[list[tuple]], start: int = 0) -> None:
    """Each batch is a list of (record_id, key, value bytes)."""
    for i, rows in enumerate(batches):
        _write(folder, "traveller_records", start + i, RECORDS,
               [(r, datetime.fromtimestamp(r, tz=timezone.utc), k, v) for r, k, v in rows])


def records_table(folder: str, rows: list[tuple]) -> None:
    """The whole traveller_records table as one file, for batch jobs."""
    _write(folder, "traveller_records", None, RECORDS,
           [(r, datetime.fromtimestamp(r, tz=timezone.utc), k, v) for r, k, v in rows])


def saved_table(folder: str, rows: list[tuple]) -> None:
    _write(folder, "saved_travellers", None, SAVED, rows)


def count_of(value: int) -> bytes:
    return int(value).to_bytes(8, "big", signed=True)
