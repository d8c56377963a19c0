"""Saving the processed layer and master, and checking they read back whole."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from zipcast.functions.columns import rows_digest
from zipcast.operators.features import build_master
from zipcast.plans.layers import StoredLayers
from zipcast.plans.storage import write_attempt

PERSISTED = ["zhvi", "zip_supply", "mortgage_rates", "unemployment", "median_income",
             "school_ratings", "crime"]


def write_and_check(df: DataFrame, folder: str) -> tuple[int, bool]:
    """Write ``df`` and read it back; returns the rows read and whether they are those written.

    The rows are counted and digested while they are written, so ``df`` is computed
    once; then the stored files are. Column names and types count too.
    """
    content = F.count(F.lit(1)).alias("rows"), rows_digest(df.columns).alias("digest")
    written = Observation()
    back = df.sparkSession.read.parquet(write_attempt(df.observe(written, *content), folder))
    read = back.agg(*content).first().asDict()
    return read["rows"], read == written.get and back.schema.simpleString() == df.schema.simpleString()


def persist_and_check(stored: StoredLayers) -> DataFrame:
    """Write each processed table and master, read it back, and compare.

    An empty master fails the job before anything is written.
    """
    computed = {name: getattr(stored.data, name)() for name in PERSISTED}
    computed["master"] = build_master(stored.panel())
    if computed["master"].isEmpty():
        raise ValueError("master has no rows; it is not saved")
    rows = [(name, *write_and_check(df, f"{stored.root}/persisted/{name}")) for name, df in computed.items()]
    return stored.spark.createDataFrame(rows, "table_name string, row_count bigint, same boolean")


def register_views(stored: StoredLayers, sql: str) -> list[str]:
    """Register the stored tables that a statement names as temporary views; returns them.

    Tables that it does not name are neither built nor read.
    """
    tables = {name: lambda name=name: stored.table(name) for name in
              ["zhvi", "rent", "sales", "zip_supply", "mortgage_rates", "unemployment",
               "median_income", "school_ratings"]}
    tables |= {f"crime_{kind}": lambda kind=kind: stored.crime_table(kind) for kind in ("violent", "property")}
    tables |= {"panel": stored.panel, "master": stored.master}
    named = [name for name in tables if re.search(rf"\b{name}\b", sql, re.IGNORECASE)]
    for name in named:
        tables[name]().createOrReplaceTempView(name)
    return named
