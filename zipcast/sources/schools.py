"""School ratings and the campus directory.

Rating files changed layout over the years; they are conformed to one schema
here. Ratings get their ZIP from the directory of the matching year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipcast.functions.columns import to_number

# First directory vintage; earlier rating years use it.
FIRST_DIRECTORY_YEAR = 2019
NO_SCORE = "."
BLANK_ZIP = " "


def _one_line(c: str | Column) -> Column:
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, "\n", " ")


def conform_school_ratings(ratings: DataFrame) -> DataFrame:
    """Published rating years (2018, 2019, 2022 on) in one schema.

    The region label loses its 'Region NN: ' prefix (11 characters in 2018,
    10 later); newlines in text become spaces; the score stays text.
    """
    year = F.col("rating_year")
    region = F.when(year == 2018, F.substring("region_name", 12, 1 << 30)).otherwise(
        F.substring("region_name", 11, 1 << 30))
    return ratings.where(year.isin(2018, 2019) | (year >= 2022)).select(
        _one_line("campus_number").alias("campus_id"),
        _one_line("district_name").alias("district"),
        _one_line(region).alias("region"),
        _one_line("county_name").alias("county"),
        _one_line("overall_score").alias("score"),
        year.cast("int").alias("year"),
    )


def scan_campus_directory(directory: DataFrame, county: str | None = None) -> DataFrame:
    """Campus id (the school number without its marker character), name and raw ZIP."""
    if county is not None:
        directory = directory.where(F.col("county_name") == county)
    return directory.select(
        F.substring("school_number", 2, 1 << 30).alias("campus_id"),
        F.col("vintage_year").cast("int").alias("year"),
        F.col("school_name").alias("campus"),
        "school_zip",
    )


def directory_year(year: str) -> Column:
    """The directory year that a rating year takes its ZIPs from."""
    return F.greatest(F.col(year).cast("int"), F.lit(FIRST_DIRECTORY_YEAR))


def campus_zips(directory: DataFrame) -> DataFrame:
    """One ZIP per campus and directory year (``vintage``)."""
    return scan_campus_directory(directory).select(
        "campus_id", F.col("year").alias("vintage"),
        F.substring("school_zip", 1, 5).alias("zipcode"),
    ).dropDuplicates(["campus_id", "vintage"])


def school_ratings(ratings: DataFrame, directory: DataFrame) -> DataFrame:
    """Campus scores with the ZIP of the directory year ``max(2019, year)``.

    A '.' score removes the row; other non-numbers are null. A ZIP that is a
    single space removes the row; an unmatched campus keeps a null ZIP. The
    directory grows with the schools, so it is not broadcast.
    """
    rated = ratings.where(~F.col("overall_score").eqNullSafe(F.lit(NO_SCORE))).select(
        F.col("campus_number").alias("campus_id"),
        F.col("rating_year").cast("int").alias("year"),
        to_number("overall_score").alias("score"),
    ).withColumn("vintage", directory_year("year"))
    return (
        rated.join(campus_zips(directory).hint("merge"), ["campus_id", "vintage"], "left")
        .where(~F.col("zipcode").eqNullSafe(F.lit(BLANK_ZIP)))
        .select("zipcode", "campus_id", "year", F.col("score").cast("double"))
        .distinct()
    )
