"""Comparison helpers: Spark results against DuckDB reference SQL, as multisets."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("landings", "landing_lines", "traveller_records", "saved_travellers")


def duck_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _text(v) -> str:
    if v is None or v is pd.NA or (isinstance(v, float) and np.isnan(v)):
        return "<null>"
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(str(int(x)) for x in v) + "]"
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if isinstance(v, (bool, np.bool_)):
        return "true" if v else "false"
    if isinstance(v, (float, np.floating)) and float(v).is_integer():
        return str(int(v))
    return str(v)


def _column_text(s: pd.Series) -> pd.Series:
    if pd.api.types.is_bool_dtype(s):
        return s.map({True: "true", False: "false"}).fillna("<null>").astype(str)
    if pd.api.types.is_numeric_dtype(s):
        values = s.astype("Float64") if not pd.api.types.is_integer_dtype(s) else s.astype("Int64")
        finite = values.dropna()
        if pd.api.types.is_integer_dtype(values) or bool(((finite % 1) == 0).all()):
            return values.astype("Int64").astype(str).replace("<NA>", "<null>")
        # The last digits of a sum depend on the order of its parts.
        return values.round(9).astype(str).replace("<NA>", "<null>")
    return pd.Series([_text(v) for v in s.astype(object).tolist()], index=s.index)


def canonical(frame: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    """Every cell as text, rows sorted: a multiset that compares exactly."""
    out = pd.DataFrame({c: _column_text(frame[c]).to_numpy() for c in columns})
    return out.sort_values(columns, kind="mergesort").reset_index(drop=True)


def assert_same_rows(spark_df, folder: str, sql: str) -> int:
    expected = duck_frame(folder, sql)
    columns = list(expected.columns)
    assert sorted(spark_df.columns) == sorted(columns), (spark_df.columns, columns)
    got = canonical(spark_df.select(*columns).toPandas(), columns)
    want = canonical(expected, columns)
    assert len(got) == len(want), (len(got), len(want))
    if not got.equals(want):
        merged = got.merge(want, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"].head(10)
        raise AssertionError(f"rows differ:\n{diff}")
    return len(got)
