"""Folder sources: CSV exports of processed tables, agency directories, incident pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipcast.functions.columns import normalize_zip
from zipcast.plans.storage import VersionedTable, path_exists
from zipcast.schemas import PROCESSED_SCHEMAS, TABLE_KEYS


def read_processed_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A processed table's CSV export, cast column by column to its declared type.

    Every field is read as text (no inference), so casts are explicit; ZIP
    text is left-padded to five characters, as a spreadsheet may strip zeros.
    """
    declared = spark.createDataFrame([], PROCESSED_SCHEMAS[table]).schema
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    cols = []
    for f in declared.fields:
        if f.name not in raw.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.name == "zipcode":
            cols.append(normalize_zip(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def import_csv_folder(spark: SparkSession, folder: str, store_root: str,
                      manifest: list[str] = list(TABLE_KEYS)) -> DataFrame:
    """Load each manifest table whose ``<name>.csv`` exists and store it.

    Each loaded table becomes a new version of ``<store_root>/<name>``;
    absent files are skipped. Returns (table_name, present, row_count).
    """
    rows = []
    for table in manifest:
        path = f"{folder.rstrip('/')}/{table}.csv"
        if not path_exists(spark, path):
            rows.append((table, False, 0))
            continue
        target = VersionedTable(spark, f"{store_root.rstrip('/')}/{table}")
        version = target.write(read_processed_csv(spark, path, table))
        rows.append((table, True, target.read_version(version).count()))
    return spark.createDataFrame(rows, "table_name string, present boolean, row_count bigint")


# Agency fields kept from a directory payload (all read as text).
AGENCY_FIELDS = ["ori", "agency_name", "agency_type_name", "state_abbr", "county_name",
                 "latitude", "longitude"]


def flatten_agency_directory(payloads: DataFrame, county_contains: str) -> DataFrame:
    """Agencies listed under county keys that contain ``county_contains``.

    Each payload body is a JSON object mapping county text to a list of
    agency records; payload rows are flattened independently.
    """
    body = F.from_json("body", "map<string, array<map<string, string>>>")
    entries = payloads.select(F.explode(body).alias("county_key", "agencies"))
    agencies = entries.where(F.col("county_key").contains(county_contains)).select(
        "county_key", F.explode("agencies").alias("a"))
    return agencies.select("county_key", *[F.col("a").getItem(f).alias(f) for f in AGENCY_FIELDS])


INCIDENT_SCHEMA = (
    "date1 string, year1 string, nibrs_crime string, nibrs_crime_category string, "
    "nibrs_crimeagainst string, x_coordinate string, y_cordinate string, zip_code string, "
    "city string, geocoded_column string"
)


def scan_incidents(spark: SparkSession, pages: str, year: int) -> DataFrame:
    """The ten fields of paged incident records (JSON lines) of one year."""
    return spark.read.schema(INCIDENT_SCHEMA).json(pages).where(
        F.col("year1") == F.lit(str(year)))
