"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ["event_requests", "raw_events", "hourly_stats", "daily_stats", "api_requests"]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    if hasattr(value, "isoformat") and getattr(value, "tzinfo", None) is not None:
        return value.astimezone(tz=None).replace(tzinfo=None)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    columns = sdf.columns
    rows = [tuple(_norm(v) for v in r) for r in sdf.collect()]
    return columns, sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(sdf, tables_dir: str, sql: str) -> int:
    columns, got = spark_rows(sdf)
    want = rows_of(duckdb_result(tables_dir, sql), columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
    return len(got)
