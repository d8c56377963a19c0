"""Tables of the Spark catalog: declared with their keys, and bucketed by ZIP.

A table with a ZIP is stored in buckets of ZIPs, sorted by its key. Spark then
runs joins, aggregations and windows per ZIP without moving a row.

The catalog entry of a table points to the folder of its current files. New
rows are written to a new folder first and the entry is moved to it, so readers
never see half a table and no file is overwritten.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipcast.functions.columns import normalize_zip, rows_digest
from zipcast.plans.storage import VersionedTable, committed_attempt, list_dirs, new_attempt
from zipcast.schemas import KEYS, PROCESSED_SCHEMAS, TABLE_KEYS
from zipcast.session import fingerprint

ROWS_PER_BUCKET = 500_000
FEWEST_BUCKETS = 8


def write_buckets(df: DataFrame, folder: str, keys: list[str], buckets: int) -> str:
    """Write ``df`` in buckets of its first key, one file each, as a new attempt; returns its path."""
    path = new_attempt(folder)
    entry = f"zipcast_{fingerprint(path)}"
    df.repartition(buckets, keys[0]).write.option("path", path).bucketBy(buckets, keys[0]).sortBy(*keys) \
        .saveAsTable(entry)
    df.sparkSession.sql(f"DROP TABLE {entry}")  # the entry only: files at a path of their own stay
    return path


def declare(spark: SparkSession, name: str, schema: str, path: str, keys: list[str], buckets: int | None) -> None:
    """Add a table to the catalog unless it has one of this name. Without ``buckets`` it has none."""
    layout = f"CLUSTERED BY ({keys[0]}) SORTED BY ({', '.join(keys)}) INTO {buckets} BUCKETS" if buckets else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet {layout} LOCATION '{path}'")


def materialize_by_zip(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table of ZIP-months stored under ``folder``, in buckets of ZIPs; written from ``build()`` if needed.

    The number of buckets follows the number of rows when the table is written.
    """
    def stored() -> tuple[int, str] | None:
        for name in list_dirs(spark, folder):
            path = committed_attempt(spark, f"{folder}/{name}")
            if name.startswith("buckets=") and path:
                return int(name.split("=")[1]), path
        return None

    found = stored()
    if found is None:
        df = build()
        buckets = max(FEWEST_BUCKETS, math.ceil(df.count() / ROWS_PER_BUCKET))
        found = buckets, write_buckets(df, f"{folder}/buckets={buckets}", KEYS, buckets)
    buckets, path = found
    name = f"zipcast_{fingerprint(path)}"
    if not spark.catalog.tableExists(name):
        fields = spark.read.parquet(path).schema
        declare(spark, name, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields), path, KEYS, buckets)
    return spark.table(name)


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with a complete key, one for each: of several, the greatest, column by column."""
    others = [c for c in df.columns if c not in keys]
    best = df.dropna(subset=keys).groupBy(*keys).agg(F.max(F.struct(*others)).alias("best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"best.{c}") for c in df.columns])


@dataclass
class Publisher:
    """The declared tables of one catalog database, with their files under ``root``."""

    spark: SparkSession
    root: str
    database: str = "zipcast"
    buckets: int = FEWEST_BUCKETS

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def files(self, table: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{table}/buckets={self.buckets}")

    def store(self, table: str, rows: DataFrame, version: int) -> None:
        """Write a version of a table's files, in buckets if it has a ZIP."""
        keys, files = TABLE_KEYS[table], self.files(table)
        if keys[0] == "zipcode":
            write_buckets(rows, files.version_folder(version), keys, self.buckets)
        else:
            files.write(rows, version)

    def point(self, table: str) -> None:
        """Declare a table, or move it, to its current files."""
        keys, files = TABLE_KEYS[table], self.files(table)
        path = files.version_path(files.current_version())
        declare(self.spark, self.name(table), PROCESSED_SCHEMAS[table], path, keys,
                self.buckets if keys[0] == "zipcode" else None)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")

    def declare_all(self) -> None:
        """Declare every table at its current files; a new one is empty. Safe to repeat."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/database'")
        for table in TABLE_KEYS:
            if self.files(table).current_version() is None:
                self.store(table, self.spark.createDataFrame([], PROCESSED_SCHEMAS[table]), 1)
            self.point(table)

    def fill(self, table: str, source: DataFrame) -> tuple[int, int]:
        """Replace the rows of a declared table; returns how many are stored and how many were set aside.

        ZIP text is padded to five characters. Rows without a complete key are set
        aside, and all but one of those that share a key. An empty source leaves the
        table as it is, and so do rows that are in it already.
        """
        current = self.spark.table(self.name(table))
        rows = source.select(*[normalize_zip(c).alias(c) if c == "zipcode" else F.col(c) for c in current.columns])
        total = rows.count()
        if not total:
            return current.count(), 0
        kept = one_per_key(rows, TABLE_KEYS[table])
        content = F.count(F.lit(1)).alias("size"), rows_digest(current.columns).alias("digest")
        new = kept.agg(*content).first()
        if new != current.agg(*content).first():
            self.store(table, kept, self.files(table).current_version() + 1)
            self.point(table)
        return new["size"], total - new["size"]

    def publish(self, sources: dict[str, Callable[[], DataFrame]]) -> DataFrame:
        """Declare all tables and fill those that have a source.

        Returns table_name, key_columns, row_count stored and set_aside per table.
        """
        self.declare_all()
        report = []
        for table, keys in TABLE_KEYS.items():
            source = sources.get(table)
            stored, aside = self.fill(table, source()) if source else (self.spark.table(self.name(table)).count(), 0)
            report.append((table, keys, stored, aside))
        return self.spark.createDataFrame(
            report, "table_name string, key_columns array<string>, row_count bigint, set_aside bigint")
