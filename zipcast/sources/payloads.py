"""JSON API payloads landed as text: labor series, census tables, crime summaries.

Bodies are parsed with ``from_json`` (malformed text parses to null, so a bad
payload yields no rows instead of failing the job) and flattened with
generators. All of it runs per row inside the executors; re-fetched payloads
are resolved with ``max_by`` aggregations that combine on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipcast.functions.columns import INCOME_NOT_AVAILABLE, to_number

LABOR_BODY = (
    "status string, Results struct<series: array<struct<seriesID: string, "
    "data: array<struct<year: string, period: string, value: string>>>>>"
)
LABOR_SUCCESS = "REQUEST_SUCCEEDED"
MONTH_MAP = "map<string, map<string, double>>"
CRIME_BODY = (
    f"array<struct<offenses: struct<rates: {MONTH_MAP}, actuals: {MONTH_MAP}>, "
    f"populations: struct<population: {MONTH_MAP}>>>"
)
CENSUS_HEADER = {"zipcode": "NAME", "median_income": "B19013_001E",
                 "total_population": "B01003_001E"}


def newest_first(fetched_at: str = "fetched_at", payload_id: str = "payload_id") -> Column:
    """Ordering of payload versions: latest fetch wins, then the greater id."""
    return F.struct(F.col(fetched_at), F.col(payload_id))


# -- labor ------------------------------------------------------------------

def _labor_entries(payloads: DataFrame) -> DataFrame:
    body = F.from_json("body", LABOR_BODY)
    first = F.try_element_at(body.getField("Results").getField("series"), F.lit(1))
    return (
        payloads.select("payload_id", "county_geoid", "fetched_at",
                        body.getField("status").alias("status"),
                        F.explode(first.getField("data")).alias("e"))
        .where(F.col("e.period").rlike(r"^M(0[1-9]|1[0-2])$"))
        .select(
            "payload_id", "county_geoid", "fetched_at", "status",
            F.col("e.year").try_cast("int").alias("year"),
            F.substring("e.period", 2, 2).cast("int").alias("month"),
            to_number("e.value").alias("unemployment_rate"),
        )
    )


def flatten_labor_series(payloads: DataFrame) -> DataFrame:
    """Every payload's first series as monthly rows; months 1-12 only, '-' is null.

    Failed requests without a series yield nothing; re-fetches are kept.
    """
    return _labor_entries(payloads).select(
        "payload_id", "county_geoid", "year", "month", "unemployment_rate")


def unemployment(payloads: DataFrame) -> DataFrame:
    """Monthly unemployment rate per county from successful payloads.

    Overlapping windows are resolved per (county, year, month) by the latest
    fetch, then the greater payload id.
    """
    rows = _labor_entries(payloads).where(F.col("status") == LABOR_SUCCESS)
    return rows.groupBy("county_geoid", "year", "month").agg(
        F.max_by("unemployment_rate", newest_first()).alias("unemployment_rate")
    ).select("county_geoid", F.col("year").cast("int"), F.col("month").cast("int"),
             F.col("unemployment_rate").cast("double"))


# -- census -----------------------------------------------------------------

def flatten_census_table(payloads: DataFrame) -> DataFrame:
    """Header-first arrays to ZIP rows; columns are found by header name.

    Sentinels are kept here; ``median_income`` drops them.
    """
    table = F.from_json("body", "array<array<string>>")
    rows = payloads.select("payload_id", "vintage_year", "fetched_at", table.alias("t")).select(
        "payload_id", "vintage_year", "fetched_at",
        F.try_element_at("t", F.lit(1)).alias("header"),
        F.posexplode("t").alias("pos", "r"),
    ).where(F.col("pos") > 0)

    def field(name: str) -> Column:
        idx = F.array_position(F.col("header"), F.lit(name))
        return F.when(idx > 0, F.try_element_at(F.col("r"), idx.cast("int")))

    return rows.select(
        "payload_id",
        F.col("vintage_year").alias("year"),
        "fetched_at",
        F.substring(field(CENSUS_HEADER["zipcode"]), 7, 1 << 30).alias("zipcode"),
        field(CENSUS_HEADER["median_income"]).alias("income_text"),
        to_number(field(CENSUS_HEADER["median_income"])).alias("median_income"),
        to_number(field(CENSUS_HEADER["total_population"])).alias("total_population"),
    )


def median_income(payloads: DataFrame, first_year: int = 2011, last_year: int = 2026,
                  with_unavailable: bool = False) -> DataFrame:
    """Yearly ZIP income and population for the requested years.

    Rows whose income is the not-available marker are removed (null income
    stays), unless ``with_unavailable`` keeps them for their population. A repeated (zipcode, vintage) keeps the latest fetch. A requested
    year with its own vintage uses it; a year after the last vintage reuses
    that vintage's rows under its own year.
    """
    rows = flatten_census_table(payloads)
    if not with_unavailable:
        rows = rows.where(~F.col("income_text").eqNullSafe(F.lit(INCOME_NOT_AVAILABLE)))
    packed = F.struct("median_income", "total_population")
    latest = rows.groupBy("zipcode", F.col("year").alias("vintage")).agg(
        F.max_by(packed, newest_first()).alias("v"))
    vintages = payloads.select(F.col("vintage_year").alias("vintage")).distinct()
    # One number: the newest vintage present (None when there are no payloads).
    last = payloads.agg(F.max("vintage_year")).first()[0]
    years = (
        payloads.sparkSession.range(first_year, last_year + 1)
        .select(F.col("id").cast("int").alias("year"))
        .join(F.broadcast(vintages), F.col("year") == F.col("vintage"), "left")
        .select("year", F.when(F.col("vintage").isNotNull(), F.col("year"))
                .when(F.col("year") > F.lit(last), F.lit(last)).alias("vintage"))
        .where(F.col("vintage").isNotNull())
    )
    # ``years`` holds at most one row per requested year: a calendar-bounded side.
    return latest.join(F.broadcast(years), "vintage").select(
        "zipcode", F.col("year").cast("int"),
        F.col("v.median_income").cast("double").alias("median_income"),
        F.col("v.total_population").cast("double").alias("total_population"),
    )


# -- crime ------------------------------------------------------------------

def crime_maps(payloads: DataFrame) -> DataFrame:
    """Payloads with their month-keyed maps: rates R, offenses A, clearances C and
    population P; null where the body lacks one or is not valid JSON."""
    # As the only element of an array: text after the object makes the body invalid.
    parsed = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), CRIME_BODY)
    body = F.when(F.size("_parsed") == 1, F.get("_parsed", F.lit(0)))
    name = F.col("agency_name")
    # Exploded from an array of one, so that Spark parses a body once and not for every use.
    return payloads.select("*", F.explode_outer(F.array(parsed)).alias("_parsed")).select(
        *payloads.columns,
        F.try_element_at(body.getField("offenses").getField("rates"),
                         F.concat(name, F.lit(" Offenses"))).alias("R"),
        F.try_element_at(body.getField("offenses").getField("actuals"),
                         F.concat(name, F.lit(" Offenses"))).alias("A"),
        F.try_element_at(body.getField("offenses").getField("actuals"),
                         F.concat(name, F.lit(" Clearances"))).alias("C"),
        F.try_element_at(body.getField("populations").getField("population"),
                         name).alias("P"),
    )


def has_all_months() -> Column:
    """Whether a payload has all four maps, each with every month of the offense counts."""
    return (
        F.col("R").isNotNull() & F.col("A").isNotNull() & F.col("C").isNotNull()
        & F.col("P").isNotNull()
        & F.coalesce(F.forall(F.map_keys("A"), lambda k: F.map_contains_key("R", k)
                              & F.map_contains_key("C", k) & F.map_contains_key("P", k)),
                     F.lit(False))
    )


def flatten_crime_summary(payloads: DataFrame) -> DataFrame:
    """Align each payload's four month-keyed maps into monthly rows.

    A payload yields nothing when its body is not valid JSON, a map is missing,
    or a month of the offense counts is absent from another map.
    """
    maps = crime_maps(payloads)
    return maps.where(has_all_months()).select(
        "payload_id", "agency_ori", "agency_name", "offense", "data_year", "fetched_at",
        "R", "C", "P", F.explode("A").alias("period", "offenses"),
    ).select(
        "payload_id",
        F.col("agency_ori").alias("agency"),
        "offense",
        F.col("data_year").cast("int").alias("year"),
        F.substring("period", 1, 2).try_cast("int").alias("month"),
        F.element_at("R", F.col("period")).alias("offenses_per_100k"),
        F.col("offenses").cast("double"),
        F.element_at("C", F.col("period")).alias("clearances"),
        F.element_at("P", F.col("period")).alias("population"),
        "fetched_at",
    )


def latest_crime_payloads(payloads: DataFrame) -> DataFrame:
    """One payload per (agency, offense, year): the latest fetch, then greater id."""
    keys = ["agency_ori", "offense", "data_year"]
    packed = F.struct(*[c for c in payloads.columns if c not in keys])
    return payloads.groupBy(*keys).agg(F.max_by(packed, newest_first()).alias("p")).select(
        *keys, "p.*")


def crime_rows(payloads: DataFrame, bridge: DataFrame) -> DataFrame:
    """Processed crime rows: each agency's monthly counts copied to all its ZIPs.

    ``bridge`` holds distinct (agency, zipcode) pairs; agencies without ZIPs
    drop out. Counts are not split between ZIPs, so they do not add up across
    ZIPs. Both sides grow with the agencies, so neither is broadcast.
    """
    flat = flatten_crime_summary(latest_crime_payloads(payloads)).where(
        F.col("offenses").isNotNull())
    kind = F.when(F.col("offense") == "V", "violent").when(F.col("offense") == "P", "property")
    return flat.join(bridge.hint("merge"), "agency").select(
        kind.alias("kind"), "zipcode", "agency", "year", "month",
        F.col("offenses_per_100k").cast("double"), F.col("offenses").cast("double"),
        F.col("clearances").cast("double"),
    ).where(F.col("kind").isNotNull())
