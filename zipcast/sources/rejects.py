"""Landed records that ingest has to discard, each with the reason.

``judged`` functions return every record of a source that ingest looks at, as
``reason`` (null for a good record) and ``record`` (the landed row as JSON). A bad
record never stops a job: it parses to nulls, which the reasons are read from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipcast.functions.columns import INCOME_NOT_AVAILABLE, first_five_digits
from zipcast.sources import payloads, schools, tracker

# What can be wrong with the records of each source.
REASONS = {
    "market_tracker": ["no_zip", "unknown_zip"],
    "crime_payloads": ["bad_body", "unmapped_agency"],
    "labor_payloads": ["failed_request"],
    "census_payloads": ["no_income"],
    "school_ratings": ["no_score", "blank_zip"],
}


def _record(df: DataFrame) -> Column:
    return F.to_json(F.struct(*df.columns)).alias("record")


def judged_tracker(rows: DataFrame, zip_geo: DataFrame) -> DataFrame:
    """All-residential ZIP rows: a region without a ZIP, or one the crosswalk lacks.

    There are at most 100,000 ZIPs of five digits, so the known ones are broadcast and
    the rows, of which one ZIP can hold a large share, stay where they are.
    """
    known = zip_geo.where(F.col("zcta5").rlike("^[0-9]{5}$")).select(
        F.col("zcta5").alias("known_zip")).distinct()
    rows = tracker.residential_zip_rows(rows)
    judged = rows.select(_record(rows), first_five_digits("region").alias("zip")).join(
        F.broadcast(known), F.col("zip") == F.col("known_zip"), "left")
    return judged.select(F.when(F.col("zip").isNull(), "no_zip").when(
        F.col("known_zip").isNull(), "unknown_zip").alias("reason"), "record")


def judged_crime(crime_payloads: DataFrame, bridge: DataFrame) -> DataFrame:
    """The newest payload of each agency, offense and year: an unusable body, or an
    agency that no ZIP belongs to."""
    latest = payloads.latest_crime_payloads(crime_payloads)
    maps = payloads.crime_maps(latest).select(
        _record(latest), F.col("agency_ori").alias("agency"),
        payloads.has_all_months().alias("usable"))
    mapped = bridge.select("agency", F.lit(True).alias("mapped")).distinct()
    return maps.join(mapped, "agency", "left").select(
        F.when(~F.col("usable"), "bad_body").when(F.col("mapped").isNull(), "unmapped_agency")
        .alias("reason"), "record")


def judged_labor(labor_payloads: DataFrame) -> DataFrame:
    """Labor payloads: requests that did not succeed."""
    status = F.from_json("body", payloads.LABOR_BODY).getField("status")
    return labor_payloads.select(
        F.when(~status.eqNullSafe(F.lit(payloads.LABOR_SUCCESS)), "failed_request").alias("reason"),
        _record(labor_payloads))


def judged_census(census_payloads: DataFrame) -> DataFrame:
    """Every ZIP row of the census arrays: income not available."""
    rows = payloads.flatten_census_table(census_payloads)
    return rows.select(F.when(F.col("income_text") == INCOME_NOT_AVAILABLE, "no_income")
                       .alias("reason"), _record(rows))


def judged_schools(ratings: DataFrame, directory: DataFrame) -> DataFrame:
    """Campus ratings: no score, or a blank ZIP in the directory of the matching year."""
    placed = ratings.select(
        _record(ratings), "overall_score", F.col("campus_number").alias("campus_id"),
        schools.directory_year("rating_year").alias("vintage")).join(
            schools.campus_zips(directory), ["campus_id", "vintage"], "left")
    return placed.select(F.when(F.col("overall_score") == schools.NO_SCORE, "no_score").when(
        F.col("zipcode") == schools.BLANK_ZIP, "blank_zip").alias("reason"), "record")


def rejected(judged: dict[str, DataFrame]) -> DataFrame:
    """The discarded records of all sources: source, reason, record."""
    return reduce(DataFrame.unionByName, [
        df.where(F.col("reason").isNotNull()).select(F.lit(source).alias("source"), "reason", "record")
        for source, df in judged.items()])


def count_rejects(judged: dict[str, DataFrame], quarantine: DataFrame) -> DataFrame:
    """Records judged and rejected per source and reason, with zeros where nothing was."""
    spark = quarantine.sparkSession
    reasons = spark.createDataFrame([(s, r) for s in judged for r in REASONS[s]],
                                    "source string, reason string")
    records = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("records")).select(F.lit(source).alias("source"), "records")
        for source, df in judged.items()])
    found = quarantine.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    return reasons.join(records, "source").join(found, ["source", "reason"], "left").select(
        "source", "reason", "records", F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"))
