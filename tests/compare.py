"""Row comparison between Spark results and DuckDB SQL restatement."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("hits", "hits_legacy", "tv_schedule"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, bool):
        return value
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value.asDict().values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, int):
        return value
    return value


def spark_rows(df):
    return [tuple(norm(v) for v in row) for row in df.collect()]


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False):
    cols, expected = duckdb_rows(folder, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    want = [tuple(norm(v) for v in row) for row in expected]
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (
            f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
            f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
