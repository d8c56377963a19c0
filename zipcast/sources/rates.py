"""The weekly mortgage-rate sheet, exported cell by cell as text columns c0..c8."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipcast.functions.columns import month_of_index, period_index, to_number, year_of_index

# Sheet columns by position after the week date.
RATE_SHEET_COLUMNS = ["rate_30yr", "fees_30yr", "rate_15yr", "fees_15yr", "rate_arm",
                      "fees_arm", "margin_arm", "spread_30yr_arm"]


def scan_rate_sheet(sheet: DataFrame) -> DataFrame:
    """Data rows by position: those whose first cell is a yyyy-MM-dd date.

    Title, note, header and footer rows are skipped wherever they sit; a week
    printed twice gives two rows.
    """
    is_date = F.col("c0").rlike(r"^\d{4}-\d{2}-\d{2}$")
    week = F.try_to_date(F.col("c0"), "yyyy-MM-dd")
    return sheet.where(is_date & week.isNotNull()).select(
        week.alias("week"),
        *[to_number(F.col(f"c{i + 1}")).alias(name) for i, name in enumerate(RATE_SHEET_COLUMNS)],
    )


def month_span(df: DataFrame, idx_col: str = "idx") -> DataFrame:
    """One row per month index from the smallest to the largest in ``df``.

    The span is bounded by the calendar, not by the data volume.
    """
    bounds = df.agg(F.min(idx_col).alias("lo"), F.max(idx_col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias(idx_col))


def monthly_mortgage_rates(sheet: DataFrame) -> DataFrame:
    """Unweighted monthly mean of the weekly 30-year rate, with gap months as null.

    Rows without a numeric rate are dropped first, so the span runs from the
    first to the last week that has one.
    """
    weeks = scan_rate_sheet(sheet).where(F.col("rate_30yr").isNotNull()).select(
        period_index(F.year("week"), F.month("week")).alias("idx"), "rate_30yr")
    means = weeks.groupBy("idx").agg(F.avg("rate_30yr").alias("mortgage_rate"))
    span = month_span(weeks)
    return span.join(F.broadcast(means), "idx", "left").select(
        year_of_index(F.col("idx")).alias("year"),
        month_of_index(F.col("idx")).alias("month"),
        F.col("mortgage_rate").cast("double"),
    )
