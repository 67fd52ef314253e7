"""Compare a Spark result with DuckDB running SQL of the same result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

PROJECT_TABLES = ["tcp_flows", "tstat_lines", "text_lines", "follows", "link_graph", "kv_commands"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows, digits: int = 10):
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=_key)


def duck_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def assert_same(spark_df, tables_dir: str, sql: str, digits: int = 10) -> int:
    """Assert equal multisets of rows (floats to ``digits`` significant digits); return the count."""
    got = normalized(spark_df.collect(), digits)
    want = normalized(duck_rows(tables_dir, sql), digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} != duckdb {w}"
    return len(got)
