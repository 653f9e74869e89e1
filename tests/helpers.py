"""Comparison helpers: run reference SQL in DuckDB and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from starforge.sources.feeds import FEED_NAMES, OPTIONAL_FEEDS

# Facts that hand-written rows test; SQL over them reads the modelled tables.
FACTS = ("fact_goals", "fact_bookings", "fact_match_events_current")


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str, model=None) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw feed under ``root``, and the facts of ``model``, as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*FEED_NAMES, *OPTIONAL_FEEDS):
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name in FACTS if model else ():
        con.register(name, getattr(model, name).toArrow())
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def assert_same(df, con, sql: str, tol: float = 1e-6) -> None:
    """The Spark frame and the SQL result hold the same multiset of rows."""
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert len(a) == len(b), f"width differs at row {i}: {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert abs(x - y) <= tol * max(1.0, abs(y)), f"row {i}: {a} != {b}"
            else:
                assert x == y, f"row {i}: {a} != {b}"
