"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("countries", "areas", "series_catalogue", "indicator_obs", "food_rows", "survey_responses")


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat().removesuffix("T00:00:00")
    if hasattr(v, "isoformat"):
        return v.isoformat().removesuffix("T00:00:00")
    if isinstance(v, (bool,)):
        return bool(v)
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    return v


def rows_of(df: pd.DataFrame, cols: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x, digits) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, sql: str, folder: str, digits: int = 10) -> None:
    """The Spark frame and the SQL result hold the same rows (as multisets),
    comparing columns by name and floats to ``digits`` significant digits
    (sums may add in a different order)."""
    left = spark_df.toPandas()
    right = duckdb_frame(sql, folder)
    cols = list(left.columns)
    assert sorted(cols) == sorted(right.columns), (cols, list(right.columns))
    a, b = rows_of(left, cols, digits), rows_of(right, cols, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
