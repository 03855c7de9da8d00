"""Helpers shared by the tests: data folders, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

ORDER_TABLES = ["order_messages", "bronze_orders", "dim_products", "dim_customers", "order_heads", "order_lines", "events"]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each order table of ``folder`` as a view of its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ORDER_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("num", float(f"{v:.12g}"))
    if isinstance(v, Decimal):
        return ("num", float(f"{float(v):.12g}"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if isinstance(v, dict):
        return ("struct", tuple((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return ("struct", tuple((k, _norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("str", str(v))


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    cur = con.execute(sql)
    return [tuple(_norm(x) for x in row) for row in cur.fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    """Equal as multisets (or as sequences with ``ordered``), with a readable diff."""
    if not ordered:
        actual, expected = sorted(actual, key=repr), sorted(expected, key=repr)
    if actual != expected:
        extra = [r for r in actual if r not in expected][:3]
        missing = [r for r in expected if r not in actual][:3]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected; "
            f"unexpected {extra}; missing {missing}"
        )
