"""Keeping a stored master up to date, with a report of every row that moved.

Every column of master is made from one ZIP's rows of the processed tables and
from the monthly rates. A digest of these inputs is stored per ZIP beside the
master; a refresh compares it with that of the current tables, and only builds
the ZIPs whose inputs changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipcast.functions.columns import rows_digest
from zipcast.operators.features import build_master
from zipcast.operators.panel import build_panel
from zipcast.plans.storage import VersionedTable, write_attempt
from zipcast.schemas import KEYS, MASTER_COLUMNS

# Two numbers are the same when they are this close, relative to the larger one
# (and to 1): sums can differ in their last digits from one run to the next.
TOLERANCE = 1e-9


def differs(before: Column, after: Column) -> Column:
    """Whether a value changed; a null differs from every value but another null."""
    size = F.greatest(F.lit(1.0), F.abs(before), F.abs(after))
    return F.coalesce(F.abs(before - after) > F.lit(TOLERANCE) * size,
                      before.isNull() != after.isNull())


def master_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks ('added') or holds otherwise ('changed')."""
    values = [c for c in MASTER_COLUMNS if c not in KEYS]
    old = before.select(*KEYS, F.struct(*values).alias("old"))
    both = after.select(*KEYS, F.struct(*values).alias("new")).join(old, KEYS, "left")
    moved = reduce(Column.__or__, [differs(F.col(f"old.{c}"), F.col(f"new.{c}")) for c in values])
    change = F.when(F.col("old").isNull(), "added").when(moved, "changed")
    return both.select(*KEYS, change.alias("change"), F.col("old.zhvi").alias("zhvi_before"),
                       F.col("new.zhvi").alias("zhvi_after")).where(F.col("change").isNotNull())


def input_digests(inputs: dict[str, DataFrame]) -> DataFrame:
    """zipcode and a digest of all rows that the ZIP's part of master is made from.

    ``inputs`` are the tables of ``build_panel``. The rates of a month count for
    every ZIP with a home value row in it.
    """
    rates = inputs["mortgage_rates"].join(inputs["unemployment"], ["year", "month"], "full")
    tables = {name: table for name, table in inputs.items() if "zipcode" in table.columns}
    tables["rates"] = inputs["zhvi"].select(*KEYS).join(F.broadcast(rates), ["year", "month"])
    parts = [table.withColumn("table", F.lit(name)).groupBy("zipcode").agg(
        rows_digest(["table", *table.columns]).alias("digest")) for name, table in tables.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("zipcode").agg(
        F.sum(F.col("digest").cast("decimal(28,0)")).alias("digest"))


def refresh_master(table: VersionedTable, inputs: dict[str, DataFrame]) -> DataFrame:
    """Bring the stored master to what the ``inputs`` of ``build_panel`` now give.

    Returns the rows that were added or changed. Rows that the inputs no longer give
    are removed. Only ZIPs whose inputs changed are built; without any, nothing is
    written. Earlier versions stay readable. The first refresh builds everything.
    """
    spark, version = table.spark, table.current_version() or 0
    known = VersionedTable(spark, f"{table.root}/inputs")
    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_attempt(df, f"{table.root}/{name}"))

    now = stored(input_digests(inputs), "digests")
    before = known.read_version(version) if version else now.limit(0)
    both = now.select("zipcode", F.col("digest").alias("now")).join(
        before.select("zipcode", F.col("digest").alias("before")), "zipcode", "full")
    changed = stored(both.where(~F.col("now").eqNullSafe(F.col("before"))).select("zipcode"), "changed")
    if version and changed.isEmpty():
        same = table.read_version(version).limit(0)
        return master_changes(same, same)
    touched = {name: rows.join(changed, "zipcode", "left_semi") if "zipcode" in rows.columns else rows
               for name, rows in inputs.items()}
    rebuilt = stored(build_master(stored(build_panel(**touched), "panel")), "rebuilt")
    old = table.read_version(version) if version else rebuilt.limit(0)
    # Under the number of the master that it belongs to: a refresh that stops between
    # both writes is done again.
    known.write(now, version + 1)
    table.write(old.join(changed, "zipcode", "left_anti").unionByName(rebuilt), version + 1)
    return master_changes(old.join(changed, "zipcode", "left_semi"), rebuilt)
