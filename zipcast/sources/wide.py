"""Wide series files: one row per region, one DOUBLE column per month-end date.

Date columns are named ``m_yyyy_MM_dd``. They are found from the file's header
(schema metadata, never the data), so a file with more months needs no change.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipcast.functions.columns import normalize_zip

DATE_COLUMN = re.compile(r"^m_(\d{4})_(\d{2})_(\d{2})$")


def date_columns(df: DataFrame) -> list[tuple[str, dt.date]]:
    """(column, date) of every date column, in date order."""
    found = []
    for name in df.columns:
        m = DATE_COLUMN.match(name)
        if m:
            found.append((name, dt.date(int(m[1]), int(m[2]), int(m[3]))))
    if not found:
        raise ValueError("no m_yyyy_MM_dd date columns in the wide file")
    return sorted(found, key=lambda p: p[1])


def unpivot_series(df: DataFrame) -> DataFrame:
    """One row per (input row, date column): region_id, region_name, date, value.

    Null cells are kept. The date is a literal per column, so this is a
    per-row Generate with no shuffle.
    """
    cells = F.array(*[
        F.struct(F.lit(d).alias("date"), F.col(c).cast("double").alias("value"))
        for c, d in date_columns(df)
    ])
    return df.select("region_id", "region_name", F.inline(cells))


def monthly_series(
    df: DataFrame,
    key: Column,
    key_name: str,
    value_name: str,
) -> DataFrame:
    """Resample a wide file to one row per key and calendar month.

    Every month from the first to the last date column gets a row for every
    key, including months with no value (null). The value is the mean of the
    non-null cells of all rows sharing the key in that month, so a region
    published twice is averaged.

    The wide rows are hash-partitioned by key before they are unpivoted: one
    shuffle of compact rows, and the result stays partitioned by key, which
    later joins and per-key windows reuse without another exchange.
    """
    dates = date_columns(df)
    first, last = dates[0][1], dates[-1][1]
    by_month: dict[tuple[int, int], list[str]] = {}
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        by_month[(y, m)] = []
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    for c, d in dates:
        by_month[(d.year, d.month)].append(c)

    # Several date columns in one month are averaged together: they travel as
    # an array and are exploded before the mean.
    multi = any(len(v) > 1 for v in by_month.values())

    def month_cell(cols: list[str]) -> str:
        values = [f"CAST({c} AS DOUBLE)" for c in cols or ["NULL"]]
        return f"array({', '.join(values)})" if multi else values[0]

    # One expression: hundreds of months made of single columns take seconds to put together.
    cells = F.expr("array(" + ", ".join(
        f"named_struct('year', {yy}, 'month', {mm}, 'v', {month_cell(cols)})"
        for (yy, mm), cols in by_month.items()) + ")")
    keyed = df.select(key.alias(key_name), *[c for c, _ in dates]).repartition(key_name)
    long = keyed.select(key_name, F.inline(cells))
    if multi:
        long = long.select(key_name, "year", "month", F.explode("v").alias("v"))
    return (
        long.groupBy(key_name, "year", "month")
        .agg(F.avg("v").alias(value_name))
        .select(
            F.col(key_name),
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            F.col(value_name).cast("double").alias(value_name),
        )
    )


def zip_series(df: DataFrame, value_name: str, state: str | None = None,
               county: str | None = None) -> DataFrame:
    """ZIP-level wide file (home values, rents) to (zipcode, year, month, value).

    Optional state and county filters select a region; unset means all rows.
    """
    if state is not None:
        df = df.where(F.col("state") == state)
    if county is not None:
        df = df.where(F.col("county_name") == county)
    return monthly_series(df, normalize_zip("region_name"), "zipcode", value_name)


def metro_series(df: DataFrame, value_name: str, state: str | None = None) -> DataFrame:
    """Metro-level wide file to (metro, year, month, value); the country row is dropped."""
    df = df.where(F.col("region_type") == "msa")
    if state is not None:
        df = df.where(F.col("state_name") == state)
    return monthly_series(df, F.col("region_name"), "metro", value_name)
