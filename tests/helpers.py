"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb


def _norm(value, places):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def normalized(rows, places: int = 9) -> Counter:
    """A multiset of rows with floats rounded, NaN made comparable, order ignored."""
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def duckdb_rows(sql: str, tables: dict[str, str]) -> list[tuple]:
    """Run ``sql`` on DuckDB with each table path registered as a view of its name."""
    con = duckdb.connect()
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
