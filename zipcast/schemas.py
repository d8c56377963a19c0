"""Declared schemas and feature lists of the processed, panel and master tables."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

KEYS = ["zipcode", "year", "month"]

PROCESSED_SCHEMAS: dict[str, str] = {
    "zhvi": "zipcode string, year int, month int, zhvi double",
    "sales": "metro string, year int, month int, sales_count double",
    "rent": "zipcode string, year int, month int, rent double",
    "listings": "metro string, year int, month int, new_listings double",
    "inventory": "metro string, year int, month int, inventory double",
    "mortgage_rates": "year int, month int, mortgage_rate double",
    "unemployment": "county_geoid string, year int, month int, unemployment_rate double",
    "median_income": "zipcode string, year int, median_income double, total_population double",
    "school_ratings": "zipcode string, campus_id string, year int, score double",
    "zip_supply": (
        "zipcode string, year int, month int, sales_count double, new_listings double, "
        "inventory double"
    ),
    "crime": (
        "kind string, zipcode string, agency string, year int, month int, "
        "offenses_per_100k double, offenses double, clearances double"
    ),
}

PROCESSED_SCHEMAS["crime_violent"] = PROCESSED_SCHEMAS["crime"]
PROCESSED_SCHEMAS["crime_property"] = PROCESSED_SCHEMAS["crime"]

# The declared tables and their keys. A folder of CSV exports may hold one <name>.csv of each.
TABLE_KEYS: dict[str, list[str]] = {
    "zhvi": KEYS,
    "sales": ["metro", "year", "month"],
    "rent": KEYS,
    "listings": ["year", "month"],
    "inventory": ["year", "month"],
    "mortgage_rates": ["year", "month"],
    "unemployment": ["county_geoid", "year", "month"],
    "median_income": ["zipcode", "year"],
    "school_ratings": ["zipcode", "campus_id", "year"],
    "crime_violent": ["zipcode", "agency", "year", "month"],
    "crime_property": ["zipcode", "agency", "year", "month"],
    "master": KEYS,
}

PANEL_COLUMNS = [
    "zipcode", "year", "month", "zhvi", "sales_count", "new_listings", "inventory",
    "mortgage_rate", "unemployment_rate", "median_income", "total_population",
    "school_rating_mean", "school_rating_max", "school_count",
    "violent_offenses", "violent_clearances", "violent_offenses_per_100k",
    "property_offenses", "property_clearances", "property_offenses_per_100k",
]

MASTER_EXTRA = [
    "zhvi_lag1m", "zhvi_lag3m", "zhvi_lag6m", "total_offenses_per_100k",
    "month_sin", "month_cos", "quarter",
    "target_zhvi_3m", "target_zhvi_6m", "target_zhvi_3m_pct", "target_zhvi_6m_pct",
]
MASTER_COLUMNS = PANEL_COLUMNS + MASTER_EXTRA

PROCESSED_SCHEMAS["master"] = ", ".join(
    f"{c} {'string' if c == 'zipcode' else 'int' if c in ('year', 'month', 'quarter') else 'double'}"
    for c in MASTER_COLUMNS)

LEVEL_TARGETS = ["target_zhvi_3m", "target_zhvi_6m"]
PCT_TARGETS = ["target_zhvi_3m_pct", "target_zhvi_6m_pct"]
TARGET_ROWS_AHEAD = {"target_zhvi_3m": 3, "target_zhvi_6m": 6}
TARGETS = LEVEL_TARGETS + PCT_TARGETS

# The 11 inputs of the forecast models, in training order.
MODEL_FEATURES = [
    "sales_count", "new_listings", "inventory", "unemployment_rate", "mortgage_rate",
    "median_income", "total_population", "zhvi_lag1m", "zhvi_lag3m", "zhvi_lag6m",
    "total_offenses_per_100k",
]

# Every master column except keys, the value itself and the targets.
SCORING_FEATURES = [c for c in MASTER_COLUMNS if c not in KEYS + ["zhvi"] + TARGETS]

MARKET_INFORMATION = [
    "mortgage_rate", "unemployment_rate", "median_income", "inventory", "sales_count",
    "new_listings",
]
ADDITIONAL_FACTORS = [
    "school_rating_mean", "violent_offenses_per_100k", "property_offenses_per_100k",
]

AGENCY_LOOKUP_SCHEMA = StructType([
    StructField("agency", StringType()),
    StructField("agency_name", StringType()),
    StructField("city", StringType()),
])
