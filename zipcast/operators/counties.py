"""Master tables of all counties, each with the county's own unemployment rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipcast.schemas import KEYS, MASTER_COLUMNS


def county_members(zip_geo: DataFrame) -> DataFrame:
    """Distinct (county_geoid, zipcode) of the crosswalk; a ZIP can lie in several counties."""
    return zip_geo.where("county_geoid IS NOT NULL AND zcta5 IS NOT NULL").select(
        "county_geoid", F.col("zcta5").alias("zipcode")).distinct()


def build_county_masters(master: DataFrame, zip_geo: DataFrame, unemployment: DataFrame) -> DataFrame:
    """The rows of master for every county that a ZIP touches, with ``county_geoid`` in front.

    Only the unemployment rate differs between counties. A month without one takes
    the latest earlier rate of the county among the months of the ZIP; a county
    without any keeps its rows, with nulls. ZIPs outside the crosswalk have no rows.
    """
    own = unemployment.select("county_geoid", "year", "month", F.col("unemployment_rate").alias("own_rate"))
    rows = master.join(county_members(zip_geo), "zipcode").join(own, ["county_geoid", "year", "month"], "left")
    past = Window.partitionBy("county_geoid", "zipcode").orderBy("year", "month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rate = F.last("own_rate", ignorenulls=True).over(past).alias("unemployment_rate")
    return rows.select("county_geoid", *KEYS, *[
        rate if c == "unemployment_rate" else F.col(c) for c in MASTER_COLUMNS if c not in KEYS])
