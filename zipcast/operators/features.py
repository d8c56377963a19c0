"""Per-ZIP time-series features over the panel and the master table.

Every window here uses one specification, ZIP rows in (year, month) order,
and offsets count rows, not calendar months, so they step over gaps. Spark
evaluates all windows of one specification after a single shuffle and sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipcast.functions.columns import pct_change, safe_ratio
from zipcast.operators.panel import zip_window
from zipcast.schemas import KEYS, MASTER_COLUMNS

LAGS = (1, 3, 6)
HORIZONS = (3, 6)


def forward_fill(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each null takes the latest earlier non-null value of its ZIP; leading nulls stay."""
    cols = columns or [c for c in df.columns if c not in KEYS]
    w = zip_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def lag_rows(c: str, k: int) -> Column:
    return F.lag(c, k).over(zip_window())


def lead_rows(c: str, k: int) -> Column:
    return F.lead(c, k).over(zip_window())


def build_master(panel: DataFrame, forward_growth: bool = False) -> DataFrame:
    """The 31-column master table from the panel.

    After the fill: value lags of 1, 3 and 6 rows; the total crime rate;
    month seasonality and quarter; level targets 3 and 6 rows ahead; and
    percent targets (now / future - 1) x 100, so a price rise is negative.
    ``forward_growth=True`` gives (future / now - 1) x 100 instead.
    """
    filled = forward_fill(panel)
    angle = F.lit(2.0 * 3.141592653589793) * F.col("month") / F.lit(12.0)
    extra: dict[str, Column] = {
        **{f"zhvi_lag{k}m": lag_rows("zhvi", k) for k in LAGS},
        "total_offenses_per_100k": F.col("violent_offenses_per_100k")
        + F.col("property_offenses_per_100k"),
        "month_sin": F.sin(angle),
        "month_cos": F.cos(angle),
        "quarter": (F.floor((F.col("month") - 1) / 3) + 1).cast("int"),
        **{f"target_zhvi_{h}m": lead_rows("zhvi", h) for h in HORIZONS},
    }
    master = filled.select("*", *[v.alias(k) for k, v in extra.items()])
    for h in HORIZONS:
        target = F.col(f"target_zhvi_{h}m")
        pct = pct_change(target, "zhvi") if forward_growth else pct_change("zhvi", target)
        master = master.withColumn(f"target_zhvi_{h}m_pct", pct)
    return master.select(*[F.col(c).cast("double") if c not in KEYS + ["quarter"] else F.col(c)
                           for c in MASTER_COLUMNS])


def price_momentum(master: DataFrame) -> DataFrame:
    """Percent change of value over the previous 1, 3 and 6 rows."""
    return master.select(*KEYS, *[
        pct_change("zhvi", lag_rows("zhvi", k)).alias(f"zhvi_pct_change_{k}m") for k in LAGS])


DRIVER_COLUMNS = ["inventory", "new_listings", "mortgage_rate", "unemployment_rate"]


def driver_lags(master: DataFrame) -> DataFrame:
    """Lags of 1, 3 and 6 rows for the supply and macro drivers."""
    return master.select(*KEYS, *[
        lag_rows(c, k).alias(f"{c}_lag{k}m") for c in DRIVER_COLUMNS for k in LAGS])


def trailing(c: str, width: int, fn) -> Column:
    """``fn`` over the ``width`` rows before the current one; null unless all exist and are non-null."""
    w = zip_window().rowsBetween(-width, -1)
    return F.when(F.count(c).over(w) == width, fn(c).over(w))


ROLLING_COLUMNS = ["zhvi", "inventory", "new_listings", "sales_count"]


def rolling_stats(master: DataFrame, widths: tuple[int, ...] = (3, 6)) -> DataFrame:
    """Mean and sample standard deviation of the previous 3 and 6 rows."""
    cols = []
    for c in ROLLING_COLUMNS:
        for width in widths:
            cols.append(trailing(c, width, F.avg).alias(f"{c}_roll{width}m_mean"))
            cols.append(trailing(c, width, F.stddev_samp).alias(f"{c}_roll{width}m_std"))
    return master.select(*KEYS, *cols)


def rolling_macro(master: DataFrame) -> DataFrame:
    """Mean of the previous three rows of both rates."""
    return master.select(*KEYS, *[
        trailing(c, 3, F.avg).alias(f"{c}_roll3m_mean")
        for c in ("mortgage_rate", "unemployment_rate")])


YOY_COLUMNS = ["zhvi", "median_income", "unemployment_rate", "sales_count", "inventory",
               "new_listings"]


def year_over_year(master: DataFrame, rows_back: int = 12) -> DataFrame:
    """Twelve-row percent change; missing months are not filled first."""
    return master.select(*KEYS, *[
        pct_change(c, lag_rows(c, rows_back)).alias(f"{c}_yoy_percent") for c in YOY_COLUMNS])


def price_to_income_ratio() -> Column:
    return safe_ratio("zhvi", "median_income")


def monthly_payment(loan_share: float = 0.8, months: int = 360) -> Column:
    """Payment on ``loan_share`` of the value at the month's rate, fixed over ``months``."""
    r = F.col("mortgage_rate") / F.lit(1200.0)
    annuity = safe_ratio(r, F.lit(1.0) - F.pow(F.lit(1.0) + r, F.lit(-months)))
    return F.lit(loan_share) * F.col("zhvi") * annuity


def affordability() -> Column:
    return safe_ratio(monthly_payment(), F.col("median_income") / F.lit(12.0))


def price_to_income(master: DataFrame) -> DataFrame:
    return master.select(*KEYS, price_to_income_ratio().alias("price_to_income_ratio"))


def mortgage_affordability(master: DataFrame) -> DataFrame:
    """Payment on 80% of the value over 30 years, as a share of monthly income."""
    return master.select(*KEYS, monthly_payment().alias("monthly_payment"),
                         affordability().alias("mortgage_affordability"))


def months_of_supply(master: DataFrame) -> DataFrame:
    return master.select(*KEYS, safe_ratio("inventory", "sales_count").alias("months_of_supply"))


def absorption_rate(master: DataFrame) -> DataFrame:
    return master.select(*KEYS, safe_ratio("sales_count", "new_listings").alias("absorption_rate"))


def price_to_crime(master: DataFrame) -> DataFrame:
    """Value relative to (crime rate + 1) for the total, violent and property rates."""
    return master.select(*KEYS, *[
        safe_ratio("zhvi", F.col(rate) + F.lit(1.0)).alias(name)
        for name, rate in (("price_to_crime", "total_offenses_per_100k"),
                           ("price_to_violent", "violent_offenses_per_100k"),
                           ("price_to_property", "property_offenses_per_100k"))])
