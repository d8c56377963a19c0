"""From published feeds to processed tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from zipcast.plans.layers import HousingData
from zipcast.plans.storage import materialize, write_attempt
from zipcast.sources.feeds import land_feed

# The processed tables that are made from feeds.
TABLES = {"zhvi": "home_values", "rent": "rents", "sales": "metro_sales", "zip_supply": "market_tracker"}


class PublishedData(HousingData):
    """Processed tables whose landed tables come from feeds, where there is one."""

    feeds: dict[str, DataFrame]

    def raw(self, name: str) -> DataFrame:
        return self.feeds[name] if name in self.feeds else super().raw(name)


@dataclass
class IngestedFeeds:
    tables: dict[str, DataFrame]  # by name, stored
    bad_lines: DataFrame  # feed, line; stored


def ingest_feeds(spark: SparkSession, feeds: dict[str, str], base: str, root: str) -> IngestedFeeds:
    """Ingest the files of each feed (its name and folder) into the processed tables below ``root``.

    The ZIP crosswalk is read from the landed tables in ``base``. Lines that can't be
    read are stored with the name of their feed.
    """
    landed = {name: land_feed(spark, path, name, f"{root}/landed") for name, path in feeds.items()}
    data = PublishedData(spark, base)
    data.feeds = {name: rows for name, (rows, _) in landed.items()}
    bad = reduce(DataFrame.unionByName, [lines for _, lines in landed.values()])
    bad_lines = spark.read.parquet(write_attempt(bad, f"{root}/bad_lines"))
    tables = {name: materialize(spark, f"{root}/{name}", getattr(data, name))
              for name, feed in TABLES.items() if feed in feeds}
    return IngestedFeeds(tables, bad_lines)
