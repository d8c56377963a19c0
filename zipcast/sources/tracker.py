"""The market tracker: 90-day rolling market figures by region, published monthly.

It is the large input. One ZIP can hold a large share of all rows through many
restatements, so the reduction to ZIP-months never gathers a key's rows in
one task: repeated rows are dropped by their whole content, the others
aggregate per (key, publication time) with map-side partial aggregation, and
``max_by`` keeps the newest publication per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipcast.functions.columns import first_five_digits, row_hash

SUPPLY_MEASURES = {"sales_count": "homes_sold", "new_listings": "new_listings",
                   "inventory": "inventory"}


def known_zips(rows: DataFrame, zip_geo: DataFrame) -> DataFrame:
    """Rows whose ZIP the crosswalk knows (a semi-join: no row is multiplied).

    Meant for reduced rows: they are shuffled by ZIP, as the crosswalk is never broadcast.
    """
    known = zip_geo.where(F.col("zcta5").isNotNull()).select(F.col("zcta5").alias("zipcode"))
    return rows.join(known.hint("merge"), "zipcode", "left_semi")


def residential_zip_rows(tracker: DataFrame) -> DataFrame:
    """The rows that ZIP supply is made from; both filters reach the Parquet scan."""
    return tracker.where(
        (F.col("region_type") == "zip code") & (F.col("property_type") == "All Residential"))


def zip_tracker_rows(tracker: DataFrame, state: str | None = None) -> DataFrame:
    """Distinct all-residential ZIP rows, keyed by ZIP and the month their period begins.

    ZIPs are the first five-digit run of the region label. Rows equal in every
    column count once: ``row_hash`` stands for the columns that are not kept. On
    a stream, Spark's state store remembers the rows that have been seen.
    """
    rows = residential_zip_rows(tracker)
    if state is not None:
        rows = rows.where(F.col("state_code") == state)
    return (
        rows.select(
            first_five_digits("region").alias("zipcode"),
            F.year("period_begin").alias("year"),
            F.month("period_begin").alias("month"),
            "last_updated",
            *[F.col(src).cast("double").alias(dst) for dst, src in SUPPLY_MEASURES.items()],
            row_hash(tracker.columns).alias("row_hash"),
        )
        .where(F.col("zipcode").isNotNull())
        .dropDuplicates()
    )


def latest_publication_means(rows: DataFrame, keys: list[str], stamp: str,
                             measures: list[str]) -> DataFrame:
    """Per key, the mean of each measure over the rows with the newest stamp.

    Stage 1 groups by (key, stamp) and keeps sums and non-null counts, which
    combine on the map side however many rows share a key. Stage 2 picks the
    newest stamp per key with ``max_by`` (also partially aggregated).
    """
    per_stamp = rows.groupBy(*keys, stamp).agg(
        *[F.sum(m).alias(f"{m}__sum") for m in measures],
        *[F.count(m).alias(f"{m}__n") for m in measures],
    )
    packed = F.struct(*[F.col(f"{m}__sum") for m in measures],
                      *[F.col(f"{m}__n") for m in measures])
    newest = per_stamp.groupBy(*keys).agg(F.max_by(packed, F.col(stamp)).alias("p"))
    return newest.select(
        *keys,
        *[F.try_divide(F.col(f"p.{m}__sum"), F.col(f"p.{m}__n")).alias(m) for m in measures],
    )


def zip_supply(tracker: DataFrame, zip_geo: DataFrame, state: str | None = None) -> DataFrame:
    """Monthly ZIP sales, new listings and inventory from the tracker.

    Per (zipcode, year, month), only rows with the greatest ``last_updated``
    count, so restatements replace older figures however late they land. Rows
    that repeat in every column count once and do not move the mean.
    """
    rows = zip_tracker_rows(tracker, state)
    out = known_zips(latest_publication_means(rows, ["zipcode", "year", "month"], "last_updated",
                                              list(SUPPLY_MEASURES)), zip_geo)
    return out.select(
        "zipcode", F.col("year").cast("int"), F.col("month").cast("int"),
        *[F.col(m).cast("double") for m in SUPPLY_MEASURES],
    )


def tracker_profile(tracker: DataFrame) -> DataFrame:
    """Rows, distinct regions and the largest region per type and year.

    For sizing and skew checks. One scan: rows are first counted per
    (type, year, region), which combines on the map side however hot a region is;
    everything else comes from those counts.
    """
    per_region = tracker.groupBy(
        "region_type", F.year("period_begin").alias("year"), "region"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_region.groupBy("region_type", "year").agg(
        F.sum("n").alias("row_count"),
        F.count("region").cast("double").alias("approx_distinct_regions"),
        F.max("n").alias("max_region_rows"),
    ).select("region_type", F.col("year").cast("int"), F.col("row_count").cast("long"),
             "approx_distinct_regions", F.col("max_region_rows").cast("long"))
