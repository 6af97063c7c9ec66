"""Comparison of a Spark result with a DuckDB statement over the same sources."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

SOURCES = ("movies", "rating_history", "additional_ratings", "beliefs", "elicitation_set", "recommendations")


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]")
    if isinstance(v, datetime.datetime):
        return _norm(pd.Timestamp(v))
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).to_datetime64().astype("datetime64[us]")
    if isinstance(v, np.datetime64):
        return None if np.isnat(v) else v.astype("datetime64[us]")
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in df.astype(object).itertuples(index=False)]


def _key(row):
    return tuple((x is None, str(x) if isinstance(x, np.datetime64) else (0 if x is None else x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same(got: pd.DataFrame, want: pd.DataFrame, ordered: bool = False) -> None:
    assert list(got.columns) == list(want.columns)
    a, b = rows(got), rows(want)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    if not ordered:
        a.sort(key=_key)
        b.sort(key=_key)
    for ra, rb in zip(a, b):
        assert all(_close(x, y) for x, y in zip(ra, rb)), f"{ra} != {rb}"
