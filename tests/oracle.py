"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb

TZ_UTC = dt.timezone.utc


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(TZ_UTC).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(sql: str, folder: str) -> Counter:
    con = duckdb_connection(folder)
    try:
        return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
    finally:
        con.close()


def diff(spark_df, sql: str, folder: str, show: int = 5) -> str | None:
    """None when both sides hold the same multiset of rows, else a short report."""
    a = spark_rows(spark_df)
    b = duckdb_rows(sql, folder)
    if a == b:
        return None
    only_a = [str(r)[:300] for r in list((a - b).elements())[:show]]
    only_b = [str(r)[:300] for r in list((b - a).elements())[:show]]
    return (
        f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
        f"only in spark: {only_a}\nonly in duckdb: {only_b}"
    )
