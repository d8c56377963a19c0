"""The housing feeds in the text form they are published in: CSV, and compressed TSV.

Publishers add columns and change their order from one release to the next, so
files are read by the names in their own header: those with the same header in
one scan. Every line that has more or fewer fields than its header is set aside;
it never stops a job. A feed is landed once as Parquet, as compressed text can't
be read in parts.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipcast.plans.storage import write_attempt

BAD_LINE = "bad_line"
# Spark reads an empty field and a quoted empty text alike unless the latter gets a value of its own.
EMPTY_TEXT = "\x01"

SERIES_TYPES = {"region_id": "bigint", "size_rank": "int"}
TRACKER_TYPES = {
    "period_begin": "date", "period_end": "date", "period_duration": "int", "table_id": "bigint",
    "property_type_id": "int", "is_seasonally_adjusted": "boolean", "last_updated": "timestamp_ntz",
    **dict.fromkeys(["median_sale_price", "median_list_price", "median_ppsf", "median_list_ppsf"], "double"),
    **dict.fromkeys(["homes_sold", "pending_sales", "new_listings", "inventory", "median_dom", "avg_sale_to_list",
                     "sold_above_list", "price_drops", "off_market_in_two_weeks"], "float"),
}


@dataclass(frozen=True)
class Feed:
    """How a feed is written. Columns without a type are text."""

    separator: str
    types: dict[str, str]


FEEDS = {
    "home_values": Feed(",", SERIES_TYPES),
    "rents": Feed(",", SERIES_TYPES),
    "metro_sales": Feed(",", SERIES_TYPES),
    "market_tracker": Feed("\t", TRACKER_TYPES),
}


def landed_name(published: str) -> str:
    """A published column name as the landed tables write it: RegionID, PERIOD_END or 2020-01-31."""
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", published):
        return "m_" + published.replace("-", "_")
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", published).lower()


def header_of(spark: SparkSession, path: str, separator: str) -> tuple[str, ...]:
    """The column names of one file, plain or compressed. Only its first line is read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        plain = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(plain, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([line or ""], delimiter=separator), ()))


def typed(name: str, types: dict[str, str]) -> Column:
    """A text column as its landed type; text that is no such value becomes null."""
    kind = "double" if name.startswith("m_") else types.get(name)
    return (F.col(name).try_cast(kind) if kind else F.replace(F.col(name), F.lit(EMPTY_TEXT), F.lit(""))).alias(name)


def read_files(spark: SparkSession, files: list[str], header: tuple[str, ...], feed: Feed) -> DataFrame:
    """Files with one header. ``bad_line`` holds the text of a line with another number of fields."""
    names = [landed_name(c) for c in header]
    schema = ", ".join(f"`{c}` string" for c in [*names, BAD_LINE])
    lines = spark.read.schema(schema).csv(
        files, header=True, sep=feed.separator, quote='"', escape='"', multiLine=True, mode="PERMISSIVE",
        emptyValue=EMPTY_TEXT, columnNameOfCorruptRecord=BAD_LINE)
    return lines.select(*[typed(c, feed.types) for c in names], BAD_LINE)


def land_feed(spark: SparkSession, path: str, name: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Land all files of a feed under ``path`` (a folder or glob) as one Parquet table below ``root``.

    Returns its rows, and its bad lines as feed and line. A column that some
    files lack is null in their rows.
    """
    feed, layouts = FEEDS[name], defaultdict(list)
    for row in spark.read.format("binaryFile").load(path).where("length > 0").select("path").collect():
        layouts[header_of(spark, row["path"], feed.separator)].append(row["path"])
    if not layouts:
        raise ValueError(f"no files of the feed {name} under {path}")
    parts = [read_files(spark, files, header, feed) for header, files in layouts.items()]
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    landed = spark.read.parquet(write_attempt(whole, f"{root}/{name}"))
    bad = landed.where(F.col(BAD_LINE).isNotNull()).select(F.lit(name).alias("feed"), F.col(BAD_LINE).alias("line"))
    return landed.where(F.col(BAD_LINE).isNull()).drop(BAD_LINE), bad
