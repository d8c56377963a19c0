"""Shape and quality profiles of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def list_zipcodes(zhvi: DataFrame) -> DataFrame:
    """One row: the distinct ZIPs in ascending order, and how many there are.

    ZIPs are made distinct across the cluster first; only the distinct list
    is gathered into the single output row.
    """
    distinct = zhvi.select("zipcode").distinct()
    return distinct.agg(
        F.sort_array(F.collect_list("zipcode")).alias("zipcodes"),
        F.count("zipcode").alias("count"),
    )


def profile_panel(panel: DataFrame) -> DataFrame:
    """Rows, columns, distinct ZIPs and the true first and last (year, month)."""
    period = F.struct("year", "month")
    return panel.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(panel.columns)).cast("int").alias("column_count"),
        F.count_distinct("zipcode").alias("distinct_zipcodes"),
        F.min(period).alias("lo"),
        F.max(period).alias("hi"),
    ).select(
        "row_count", "column_count", "distinct_zipcodes",
        F.col("lo.year").alias("first_year"), F.col("lo.month").alias("first_month"),
        F.col("hi.year").alias("last_year"), F.col("hi.month").alias("last_month"),
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Percent null per column, only columns with nulls, highest first (one scan)."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot("__rows", df.columns, "column_name", "nulls")
    return long.select(
        "column_name",
        (F.lit(100.0) * F.col("nulls") / F.col("__rows")).alias("null_pct"),
    ).where(F.col("null_pct") > 0).orderBy(F.col("null_pct").desc(), "column_name")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and a non-empty flag per named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "row_count", (F.col("row_count") > 0).alias("non_empty"))
