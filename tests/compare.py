"""Compare a Spark result with a DuckDB statement of it, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW = [
    "home_values", "rents", "metro_sales", "market_tracker", "rate_sheet", "labor_payloads",
    "census_payloads", "campus_directory", "school_ratings", "agency_cities", "zip_geo",
    "crime_payloads",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    cols = ", ".join(f'"{c}"' for c in columns)
    return [tuple(_norm(v) for v in r) for r in con.sql(f"SELECT {cols} FROM rel").fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the two results; empty when they are equal."""
    cols = spark_df.columns
    a = sorted(spark_rows(spark_df), key=_key)
    b = sorted(duck_rows(con, sql, cols), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} (spark) != {len(b)} (duckdb)")
    for x, y in zip(a, b):
        if not _same(x, y):
            problems.append(f"spark {x}\n duck {y}")
            if len(problems) >= limit:
                break
    return problems
