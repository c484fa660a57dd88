"""Shared helpers: tiny frames from tuples, and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

from worklens.sources.loader import Tables

TABLES = ["tenants", "users", "subscriptions", "billing_summary", "teams", "team_members", "projects", "tasks",
          "attendance", "team_messages", "notifications", "changes", "team_message_reads", "team_message_deletions",
          "leave_requests", "activity_logs"]

UTC = dt.timezone.utc


def ts(*parts) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=UTC)


def frame(spark, ddl: str, rows: list[tuple]):
    return spark.createDataFrame(rows, ddl)


def tables(spark, **frames) -> Tables:
    """Tables from (ddl, rows) pairs or frames; absent columns are filled."""
    built = {}
    for name, value in frames.items():
        built[name] = frame(spark, *value) if isinstance(value, tuple) else value
    return Tables.of(spark, **built)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(UTC).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat() + "T00:00:00"
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def sorted_rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_matches_sql(spark_df, sql: str, folder: str) -> None:
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).df()
    assert sorted(got.columns) == sorted(want.columns)
    cols = list(want.columns)
    a, b = sorted_rows(got, cols), sorted_rows(want, cols)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    assert a == b


def collect(df, *order):
    return [r.asDict() for r in df.orderBy(*order).collect()] if order else [r.asDict() for r in df.collect()]
