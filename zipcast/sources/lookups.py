"""Small lookups: the ZIP-county crosswalk and the agency-city table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipcast.schemas import AGENCY_LOOKUP_SCHEMA


def county_zips(zip_geo: DataFrame, county_geoid: str, year: int | None = None) -> DataFrame:
    """Distinct ZIP areas touching one county. ``year`` is accepted and ignored."""
    del year
    return zip_geo.where(
        (F.col("county_geoid") == county_geoid) & F.col("zcta5").isNotNull()
    ).select(F.col("zcta5").alias("zipcode")).distinct()


def agency_lookup(agencies: DataFrame) -> DataFrame:
    """The agency-city lookup with its declared schema, values unchanged."""
    return agencies.select(*[F.col(f.name).cast(f.dataType) for f in AGENCY_LOOKUP_SCHEMA.fields])


def agency_zip_bridge(zip_geo: DataFrame, agencies: DataFrame) -> DataFrame:
    """Distinct (zipcode, agency) pairs linked through exact city text.

    A ZIP row whose city matches no agency gives a pair with a null agency.
    """
    zips = zip_geo.where(F.col("zcta5").isNotNull()).select(
        F.col("zcta5").alias("zipcode"), "city")
    return zips.join(agencies.select("agency", "city"), "city", "left").select(
        "zipcode", "agency").distinct()


def agency_zips(zip_geo: DataFrame, agencies: DataFrame) -> DataFrame:
    """Distinct (agency, zipcode) pairs for agencies that serve at least one ZIP.

    Both tables grow with the regions they cover, so neither is broadcast.
    """
    zips = zip_geo.where(F.col("zcta5").isNotNull()).select(
        F.col("zcta5").alias("zipcode"), "city")
    return agencies.select("agency", "city").join(zips.hint("merge"), "city").select(
        "agency", "zipcode").distinct()
