"""Comparing Spark results with DuckDB SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from tripstar.schemas import SCHEMAS


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``source_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item"):
        return value.item()
    return value


def _rows(frame: pd.DataFrame) -> list[tuple]:
    frame = frame.astype(object).where(frame.notna(), None)
    return [tuple(_cell(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v).__name__) if v is not None else "",
                  round(v, 6) if isinstance(v, float) else v if v is not None else 0)
                 for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def assert_same_rows(spark_frame: pd.DataFrame, sql_frame: pd.DataFrame, rel: float = 1e-9,
                     ordered_by: str | None = None) -> None:
    """Equal column names and equal multisets of rows (floats within ``rel``)."""
    assert list(spark_frame.columns) == list(sql_frame.columns), \
        (list(spark_frame.columns), list(sql_frame.columns))
    left, right = _rows(spark_frame), _rows(sql_frame)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from SQL"
    left.sort(key=_key)
    right.sort(key=_key)
    for a, b in zip(left, right):
        assert len(a) == len(b)
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"\nspark: {a}\nsql:   {b}"
