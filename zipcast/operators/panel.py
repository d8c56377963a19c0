"""The ZIP-by-month panel: processed tables joined onto the home-value rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipcast.schemas import KEYS, PANEL_COLUMNS

ANNUAL_FILLED = ["median_income", "total_population", "school_rating_mean",
                 "school_rating_max", "school_count"]
CRIME_MEASURES = ["offenses", "clearances", "offenses_per_100k"]


def zip_window() -> Window:
    """Rows of one ZIP in time order."""
    return Window.partitionBy("zipcode").orderBy("year", "month")


def school_summary(schools: DataFrame) -> DataFrame:
    """Mean, max and count of non-null scores per ZIP and year (null ZIPs excluded)."""
    return schools.where(F.col("zipcode").isNotNull()).groupBy("zipcode", "year").agg(
        F.avg("score").alias("school_rating_mean"),
        F.max("score").alias("school_rating_max"),
        F.count("score").cast("double").alias("school_count"),
    )


def crime_summary(crime: DataFrame) -> DataFrame:
    """Per ZIP and month, sums over agencies for each kind as violent_* and property_*.

    Both kinds come out of one aggregation. A kind with rows whose values are
    all null sums to 0; a kind with no rows in that month stays null.
    """
    aggs = []
    for kind in ("violent", "property"):
        is_kind = F.col("kind") == kind
        present = F.count_if(is_kind) > 0
        for m in CRIME_MEASURES:
            total = F.coalesce(F.sum(F.when(is_kind, F.col(m))), F.lit(0.0))
            aggs.append(F.when(present, total).cast("double").alias(f"{kind}_{m}"))
    return crime.groupBy(*KEYS).agg(*aggs)


def build_panel(
    zhvi: DataFrame,
    zip_supply: DataFrame,
    mortgage_rates: DataFrame,
    unemployment: DataFrame,
    median_income: DataFrame,
    schools: DataFrame,
    crime: DataFrame,
    income_join: str = "inner",
) -> DataFrame:
    """The 20-column panel, one row per (zipcode, year, month) of ``zhvi``.

    ``unemployment`` is one region's (year, month, unemployment_rate). Income
    is inner-joined by default, so ZIP-years without income drop out; pass
    ``income_join="left"`` to keep them. Income, population and the school
    columns then carry forward per ZIP.

    The value rows are hash-partitioned by ZIP once; every later join key
    and the fill window start with the ZIP, so they reuse that partitioning
    and only the smaller sides are shuffled to meet it. The month-only macro
    series are bounded by the calendar and broadcast; the ZIP-level sides are
    always shuffled. Their files can be fifty times smaller than their rows in
    memory, so Spark would broadcast tables of hundreds of megabytes.
    """
    macro = mortgage_rates.select("year", "month", "mortgage_rate").join(
        unemployment.select("year", "month", "unemployment_rate"), ["year", "month"], "full")
    supply = zip_supply.select(*KEYS, "sales_count", "new_listings", "inventory")
    income = median_income.select("zipcode", "year", "median_income", "total_population")
    panel = (
        zhvi.select(*KEYS, "zhvi").repartition("zipcode")
        .join(supply.hint("merge"), KEYS, "left")
        .join(F.broadcast(macro), ["year", "month"], "left")
        .join(income.hint("merge"), ["zipcode", "year"], income_join)
        .join(school_summary(schools).hint("merge"), ["zipcode", "year"], "left")
        .join(crime_summary(crime).hint("merge"), KEYS, "left")
    )
    w = zip_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = {c: F.last(c, ignorenulls=True).over(w) for c in ANNUAL_FILLED}
    types = {"zipcode": "string", "year": "int", "month": "int"}
    return panel.select(*[filled.get(c, F.col(c)).cast(types.get(c, "double")).alias(c)
                          for c in PANEL_COLUMNS])
