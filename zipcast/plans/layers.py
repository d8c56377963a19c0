"""The processed layer, panel and master, built from a folder of landed tables.

``HousingData`` names each processed table as a lazy DataFrame built from the
raw tables. ``StoredLayers`` writes each one once under the session's work
folder and reads it back, so the many jobs that start from master share one
computation and a short lineage. A stored table is keyed by the landed tables
it reads: a new crime file leaves stored home values alone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipcast.operators.features import build_master
from zipcast.operators.panel import build_panel
from zipcast.plans.catalog import materialize_by_zip
from zipcast.plans.storage import materialize, source_stamps
from zipcast.schemas import PROCESSED_SCHEMAS
from zipcast.session import fingerprint, work_dir
from zipcast.sources import lookups, payloads, rates, schools, tracker, wide
from zipcast.sources.raw import RAW_TABLES, read_raw


@dataclass
class Region:
    """Region and year settings of a build. Unset filters mean every row."""

    state: str | None = None
    county_name: str | None = None
    county_geoid: str = "48001"
    income_first_year: int = 2011
    income_last_year: int = 2026


@dataclass
class HousingData:
    """Processed tables of one landing folder, as lazy DataFrames."""

    spark: SparkSession
    base: str
    region: Region = field(default_factory=Region)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.base, name)

    def zhvi(self) -> DataFrame:
        return wide.zip_series(self.raw("home_values"), "zhvi", self.region.state,
                               self.region.county_name)

    def rent(self) -> DataFrame:
        return wide.zip_series(self.raw("rents"), "rent", self.region.state,
                               self.region.county_name)

    def sales(self) -> DataFrame:
        return wide.metro_series(self.raw("metro_sales"), "sales_count", self.region.state)

    def zip_supply(self) -> DataFrame:
        return tracker.zip_supply(self.raw("market_tracker"), self.raw("zip_geo"),
                                  self.region.state)

    def mortgage_rates(self) -> DataFrame:
        return rates.monthly_mortgage_rates(self.raw("rate_sheet"))

    def unemployment(self) -> DataFrame:
        return payloads.unemployment(self.raw("labor_payloads"))

    def median_income(self) -> DataFrame:
        return payloads.median_income(self.raw("census_payloads"),
                                      self.region.income_first_year,
                                      self.region.income_last_year)

    def school_ratings(self) -> DataFrame:
        return schools.school_ratings(self.raw("school_ratings"), self.raw("campus_directory"))

    def agency_zips(self) -> DataFrame:
        return lookups.agency_zips(self.raw("zip_geo"), self.raw("agency_cities"))

    def crime(self) -> DataFrame:
        return payloads.crime_rows(self.raw("crime_payloads"), self.agency_zips())


# The landed tables that each stored table is made from.
READS = {
    "zhvi": ["home_values"],
    "rent": ["rents"],
    "sales": ["metro_sales"],
    "zip_supply": ["market_tracker", "zip_geo"],
    "mortgage_rates": ["rate_sheet"],
    "unemployment": ["labor_payloads"],
    "median_income": ["census_payloads"],
    "school_ratings": ["school_ratings", "campus_directory"],
    "crime": ["crime_payloads", "zip_geo", "agency_cities"],
}
PANEL_TABLES = ["zhvi", "zip_supply", "mortgage_rates", "unemployment", "median_income",
                "school_ratings", "crime"]
READS["master"] = sorted({raw for name in PANEL_TABLES for raw in READS[name]})


class StoredLayers:
    """Processed tables, panel and master of a landing folder, written once and reused."""

    def __init__(self, spark: SparkSession, base: str, region: Region | None = None):
        self.spark = spark
        self.data = HousingData(spark, base, region or Region())
        self.stamps: dict[str, str] = {}

    def key(self, name: str | None = None) -> str:
        """What a stored table depends on, or any result of all landed tables."""
        reads = READS[name] if name else RAW_TABLES
        if missing := [raw for raw in reads if raw not in self.stamps]:
            self.stamps |= source_stamps(self.spark, self.data.base, missing)
        return fingerprint(*[self.stamps[raw] for raw in reads], self.data.region)

    def folder(self, name: str) -> str:
        return f"{work_dir(self.spark)}/layers/{name}/{self.key(name)}"

    @property
    def root(self) -> str:
        """A folder for results that may read any landed table."""
        return f"{work_dir(self.spark)}/layers/all/{self.key()}"

    def table(self, name: str) -> DataFrame:
        """A stored processed table. Crime rows lie in one partition for each kind."""
        build = getattr(self.data, name)
        if name != "crime":
            return materialize(self.spark, self.folder(name), build)
        schema = PROCESSED_SCHEMAS[name]
        columns = self.spark.createDataFrame([], schema).columns
        return materialize(self.spark, self.folder(name), build, ["kind"], schema).select(columns)

    def crime_table(self, kind: str) -> DataFrame:
        """The violent or property partition of the stored crime table."""
        return self.table("crime").where(F.col("kind") == kind)

    def region_unemployment(self) -> DataFrame:
        return self.table("unemployment").where(
            F.col("county_geoid") == self.data.region.county_geoid)

    def panel_inputs(self) -> dict[str, DataFrame]:
        """The stored tables that the panel joins, by the names that ``build_panel`` gives them.

        Missing ones are built at the same time, as most are too small to keep a cluster busy.
        """
        self.key("master")  # looks at the landed files of all of them at once
        with ThreadPoolExecutor(max_workers=len(PANEL_TABLES)) as pool:
            tables = dict(zip(PANEL_TABLES, pool.map(self.table, PANEL_TABLES)))
        tables.pop("unemployment")
        tables["schools"] = tables.pop("school_ratings")
        return tables | {"unemployment": self.region_unemployment()}

    def panel(self) -> DataFrame:
        return materialize(self.spark, f"{self.folder('master')}/panel",
                           lambda: build_panel(**self.panel_inputs()))

    def master(self) -> DataFrame:
        """The stored master table, in buckets of ZIPs; building an empty master is an error."""
        def build() -> DataFrame:
            panel = self.panel()
            if panel.isEmpty():  # master has one row per panel row
                raise ValueError("master table would be empty; nothing written")
            return build_master(panel)
        return materialize_by_zip(self.spark, f"{self.folder('master')}/master", build)
