"""Keep the ZIP supply table current while tracker rows keep landing.

State per (zipcode, year, month): the newest ``last_updated`` seen and the
sums and non-null counts of the measures over the rows carrying it. A batch
is reduced the same way and merged: a newer stamp replaces the state, an
equal stamp adds to it, an older one is ignored. Rows that were delivered
before are dropped by Spark's own streaming state, so they are not added
again. The result is the same as the batch job over all rows, whatever the
arrival order or batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipcast.plans.storage import VersionedTable
from zipcast.sources.tracker import SUPPLY_MEASURES, known_zips, zip_tracker_rows
from zipcast.streaming.state import read_base

KEYS = ["zipcode", "year", "month"]
MEASURES = list(SUPPLY_MEASURES)
STATE_SCHEMA = (
    "zipcode string, year int, month int, last_updated timestamp_ntz, "
    + ", ".join(f"{m}__sum double, {m}__n bigint" for m in MEASURES)
)


def reduce_rows(rows: DataFrame) -> DataFrame:
    """Per key and stamp: sums and non-null counts of each measure."""
    return rows.groupBy(*KEYS, "last_updated").agg(
        *[F.sum(m).alias(f"{m}__sum") for m in MEASURES],
        *[F.count(m).alias(f"{m}__n") for m in MEASURES],
    )


def merge_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Newest stamp per key wins; equal stamps add up."""
    both = state.unionByName(batch).groupBy(*KEYS, "last_updated").agg(
        *[F.sum(f"{m}__sum").alias(f"{m}__sum") for m in MEASURES],
        *[F.sum(f"{m}__n").alias(f"{m}__n") for m in MEASURES],
    )
    packed = F.struct(*[c for c in both.columns if c not in KEYS])
    return both.groupBy(*KEYS).agg(F.max_by(packed, F.col("last_updated")).alias("s")) \
        .select(*KEYS, "s.*")


def supply_view(state: DataFrame) -> DataFrame:
    """The maintained table: means over the rows of the newest stamp."""
    return state.select(*KEYS, *[
        F.try_divide(F.col(f"{m}__sum"), F.col(f"{m}__n")).alias(m) for m in MEASURES])


def run_zip_supply_stream(spark: SparkSession, landing: str, zip_geo: DataFrame,
                          state_root: str, checkpoint: str) -> DataFrame:
    """Process every tracker file landed under ``landing`` (a folder or glob) and
    return the maintained ZIP supply table.

    Progress is saved in ``checkpoint``; a restart resumes from it. Its state holds
    one short entry for every distinct ZIP row ever delivered: on a cluster, keep
    it in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
    """
    schema = spark.read.parquet(landing).schema
    table = VersionedTable(spark, state_root)
    stream = spark.readStream.schema(schema).parquet(landing)
    rows = zip_tracker_rows(stream)

    def merge(batch: DataFrame, batch_id: int) -> None:
        state = read_base(table, batch_id, STATE_SCHEMA)
        table.write(merge_state(state, known_zips(reduce_rows(batch), zip_geo)), batch_id + 1)

    query = (rows.writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return supply_view(table.read(STATE_SCHEMA))
