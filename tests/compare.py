"""Order-insensitive comparison of query results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "room_categories rooms guests bookings employees visitors visit_logs vehicles traffic_signals "
    "violations topic_records api_requests readings signal_changes room_properties property_changes"
).split()


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v.normalize())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"only in spark: {only_a}\nonly in sql: {only_b}"
