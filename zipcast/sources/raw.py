"""Reading the raw landed tables.

Each landed table is one Parquet dataset ``<base>/<name>.parquet``. Reads are
lazy, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = [
    "home_values", "rents", "metro_sales", "market_tracker", "rate_sheet",
    "labor_payloads", "census_payloads", "campus_directory", "school_ratings",
    "agency_cities", "zip_geo", "crime_payloads",
]


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet") if "://" not in base else f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed table as a DataFrame."""
    return spark.read.parquet(table_path(base, name))
