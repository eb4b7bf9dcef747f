"""Running reference SQL in DuckDB and comparing its rows with a Spark DataFrame."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb

TABLES = ["change_log", "git_objects", "remote_refs", "watchlist", "search_pages", "scan_outputs",
          "cursor_history", "daily_reports", "scan_rules"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def sql_rows(base: str, sql: str, columns: list[str]):
    con = duck(base)
    rel = con.sql(sql)
    got_cols = rel.columns
    data = rel.fetchall()
    idx = [got_cols.index(c) for c in columns]
    return normalized([tuple(r[i] for i in idx) for r in data])


def spark_rows(df, columns: list[str]):
    return normalized([tuple(r[c] for c in columns) for r in df.select(*columns).collect()])


def diff(a, b, limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    return f"only spark: {sorted(sa - sb, key=_key)[:limit]}\nonly sql: {sorted(sb - sa, key=_key)[:limit]}"
