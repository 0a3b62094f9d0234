"""Comparison of a Spark result with DuckDB running the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ["report_payloads", "origin_reports", "processed_records", "league_records", "aggregate_records", "export_columns"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in (v.tolist() if isinstance(v, np.ndarray) else v))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    data = [tuple(_norm(x) for x in r) for r in sdf.collect()]
    return cols, sorted(data, key=lambda r: tuple((x is None, str(x)) for x in r))


def _as_dates(rows: list[tuple], positions: list[int]) -> list[tuple]:
    out = []
    for r in rows:
        r = list(r)
        for i in positions:
            if isinstance(r[i], dt.datetime):
                r[i] = r[i].date()
        out.append(tuple(r))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(sdf, root: str, sql: str):
    from pyspark.sql.types import DateType

    cols, got = spark_rows(sdf)
    expected_df = duck(root, sql)
    assert list(expected_df.columns) == cols, (list(expected_df.columns), cols)
    dates = [i for i, f in enumerate(sdf.schema.fields) if isinstance(f.dataType, DateType)]
    expected = _as_dates(rows_of(expected_df, cols), dates)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
