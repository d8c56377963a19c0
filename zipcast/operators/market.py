"""Market queries over master: histories, snapshots, period lookups, rankings.

Every query answers for all ZIPs (or a table of requests) in one job. Picking
a ZIP's newest row is a ``max_by`` aggregation, which combines on the map
side, instead of a sort of each ZIP's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipcast.functions.columns import pct_change, safe_ratio
from zipcast.operators import features
from zipcast.schemas import ADDITIONAL_FACTORS, KEYS, MARKET_INFORMATION


def year_bounds(df: DataFrame, year_start: int | None, year_end: int | None) -> DataFrame:
    """Inclusive year bounds; only ``None`` means unbounded (0 is a real bound)."""
    if year_start is not None:
        df = df.where(F.col("year") >= F.lit(year_start))
    if year_end is not None:
        df = df.where(F.col("year") <= F.lit(year_end))
    return df


def price_history(zhvi: DataFrame, year_start: int | None = None,
                  year_end: int | None = None) -> DataFrame:
    """Unfilled monthly values of every ZIP within the bounds, in time order."""
    return year_bounds(zhvi, year_start, year_end).select(*KEYS, "zhvi").orderBy(*KEYS)


HISTORY_COLUMNS = ["zhvi", "zhvi_lag1m", "zhvi_lag3m", "zhvi_lag6m", "target_zhvi_3m",
                   "target_zhvi_6m"]


def market_history(master: DataFrame, year_start: int | None = None,
                   year_end: int | None = None) -> DataFrame:
    """Master rows within the bounds in time order, with each ZIP's row count."""
    rows = year_bounds(master, year_start, year_end).select(*KEYS, *HISTORY_COLUMNS)
    counts = rows.groupBy("zipcode").agg(F.count(F.lit(1)).alias("record_count"))
    return rows.join(counts, "zipcode").select(*KEYS, *HISTORY_COLUMNS, "record_count") \
        .orderBy(*KEYS)


def newest_per_zip(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each ZIP's row with the greatest (year, month), restricted to ``columns``."""
    packed = F.struct(*[F.col(c) for c in ["year", "month", *columns]])
    return df.groupBy("zipcode").agg(
        F.max_by(packed, F.struct("year", "month")).alias("r")).select("zipcode", "r.*")


def snapshot_groups() -> list[Column]:
    return [
        F.struct(*[F.col(c).cast("double").alias(c) for c in MARKET_INFORMATION])
        .alias("market_information"),
        F.struct(*[F.col(c).cast("double").alias(c) for c in ADDITIONAL_FACTORS])
        .alias("additional_factors"),
    ]


def latest_snapshot(master: DataFrame) -> DataFrame:
    """Newest master row of each ZIP as current value plus two groups of signals."""
    newest = newest_per_zip(master, ["zhvi", *MARKET_INFORMATION, *ADDITIONAL_FACTORS])
    return newest.select(*KEYS, F.col("zhvi").alias("current_zhvi"), *snapshot_groups())


SIGNALS = MARKET_INFORMATION + ADDITIONAL_FACTORS


def lookup_period(master: DataFrame, year: int, month: int) -> DataFrame:
    """Value and nine signals of every ZIP at exactly one (year, month)."""
    return master.where((F.col("year") == year) & (F.col("month") == month)).select(
        "zipcode", "zhvi", *SIGNALS)


def resolve_period(master: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve requests (zipcode, year, month; either may be null) to master periods.

    Both given: that exact month. Year only: the last month of that year.
    Month only: the latest year with that month. Neither: the newest row.
    Each mode is an equi-join against a per-ZIP aggregate of master, so a
    request meets at most one row. Extra request columns pass through; an
    unmatched request gets status 'not_found' and null year and month.
    """
    periods = master.select(*KEYS)
    exact = periods.select("zipcode", F.col("year").alias("req_year"),
                           F.col("month").alias("req_month"),
                           F.col("year").alias("_y"), F.col("month").alias("_m"))
    by_year = periods.groupBy("zipcode", F.col("year").alias("req_year")).agg(
        F.max("month").alias("_m")).withColumn("_y", F.col("req_year"))
    by_month = periods.groupBy("zipcode", F.col("month").alias("req_month")).agg(
        F.max("year").alias("_y")).withColumn("_m", F.col("req_month"))
    newest = periods.groupBy("zipcode").agg(F.max(F.struct("year", "month")).alias("p")) \
        .select("zipcode", F.col("p.year").alias("_y"), F.col("p.month").alias("_m"))

    extra = [c for c in requests.columns if c not in ("zipcode", "year", "month")]
    req = requests.select("zipcode", *extra, F.col("year").alias("req_year"),
                          F.col("month").alias("req_month"))
    has_y, has_m = F.col("req_year").isNotNull(), F.col("req_month").isNotNull()
    parts = [
        req.where(has_y & has_m).join(exact, ["zipcode", "req_year", "req_month"], "left"),
        req.where(has_y & ~has_m).join(by_year.drop("req_month"), ["zipcode", "req_year"],
                                       "left"),
        req.where(~has_y & has_m).join(by_month.drop("req_year"), ["zipcode", "req_month"],
                                       "left"),
        req.where(~has_y & ~has_m).join(newest, "zipcode", "left"),
    ]
    cols = ["zipcode", *extra, "_y", "_m"]
    resolved = parts[0].select(*cols)
    for p in parts[1:]:
        resolved = resolved.unionByName(p.select(*cols))
    return resolved.select(
        "zipcode", *extra,
        F.col("_y").cast("int").alias("year"), F.col("_m").cast("int").alias("month"),
        F.when(F.col("_y").isNotNull(), "ok").otherwise("not_found").alias("status"),
    )


SCORECARD = ["zhvi", "zhvi_pct_change_6m", "zhvi_yoy_percent", "price_to_income_ratio",
             "mortgage_affordability", "months_of_supply", "absorption_rate"]


def scorecard_rows(master: DataFrame) -> DataFrame:
    """Momentum, year-over-year change and ratios for every master row."""
    return master.select(
        *KEYS, "zhvi",
        pct_change("zhvi", features.lag_rows("zhvi", 6)).alias("zhvi_pct_change_6m"),
        pct_change("zhvi", features.lag_rows("zhvi", 12)).alias("zhvi_yoy_percent"),
        features.price_to_income_ratio().alias("price_to_income_ratio"),
        features.affordability().alias("mortgage_affordability"),
        safe_ratio("inventory", "sales_count").alias("months_of_supply"),
        safe_ratio("sales_count", "new_listings").alias("absorption_rate"),
    )


def zip_market_scorecard(master: DataFrame) -> DataFrame:
    """One row per ZIP at its newest month: value, momentum, change and ratios."""
    return newest_per_zip(scorecard_rows(master), SCORECARD).select(*KEYS, *SCORECARD)


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with rank 1..n (a bounded top-k, then a rank)."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def top_price_momentum(master: DataFrame, n: int = 10) -> DataFrame:
    """ZIPs with the strongest six-row momentum at their newest month."""
    newest = newest_per_zip(scorecard_rows(master), ["zhvi", "zhvi_pct_change_6m"]) \
        .where(F.col("zhvi_pct_change_6m").isNotNull())
    return top_n(newest, [F.col("zhvi_pct_change_6m").desc(), F.col("zipcode").asc()], n) \
        .select("rank", *KEYS, "zhvi", "zhvi_pct_change_6m")


def rent_yield(rent: DataFrame, zhvi: DataFrame) -> DataFrame:
    """Gross rental yield: twelve months of rent as a percent of the home value.

    One row per ZIP-month present in both processed tables; null when either
    value is missing or the value is 0. Both sides are keyed by
    (zipcode, year, month), so this is one equi-join.
    """
    both = rent.select(*KEYS, "rent").join(zhvi.select(*KEYS, "zhvi"), KEYS)
    return both.select(*KEYS, "rent", "zhvi",
                       (safe_ratio(F.col("rent") * 12, "zhvi") * 100).alias("gross_yield_pct"))


def rent_to_price(master: DataFrame, rent: DataFrame) -> DataFrame:
    """Rent over home value per master row; both null where that month has no rent."""
    both = master.select(*KEYS, "zhvi").join(rent.select(*KEYS, "rent"), KEYS, "left")
    return both.select(*KEYS, "zhvi", "rent",
                       safe_ratio("rent", "zhvi").alias("rent_to_price_ratio"))
