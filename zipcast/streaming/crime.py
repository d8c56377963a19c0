"""Flatten crime payloads as they land; a re-fetch replaces its earlier fetch.

State: the id and fetch time of the winning payload per (agency, offense, year),
and the crime rows flattened from the winners. A batch's newest payloads are
compared with the stored winners; for each key whose winner changed, the old rows are removed and the
new payload's rows added. An older fetch arriving late changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipcast.plans.storage import VersionedTable
from zipcast.sources.payloads import crime_rows, latest_crime_payloads, newest_first
from zipcast.streaming.state import read_base

PAYLOAD_KEYS = ["agency_ori", "offense", "data_year"]
WINNER_SCHEMA = ("agency_ori string, offense string, data_year int, payload_id bigint, "
                 "fetched_at timestamp_ntz")
WINNER_COLUMNS = [*PAYLOAD_KEYS, "payload_id", "fetched_at"]
ROWS_SCHEMA = ("kind string, zipcode string, agency string, year int, month int, "
               "offenses_per_100k double, offenses double, clearances double")
ROW_COLUMNS = ["kind", "zipcode", "agency", "year", "month", "offenses_per_100k", "offenses",
               "clearances"]


def _row_keys(winners: DataFrame) -> DataFrame:
    kind = F.when(F.col("offense") == "V", "violent").when(F.col("offense") == "P", "property")
    return winners.select(F.col("agency_ori").alias("agency"), kind.alias("kind"),
                          F.col("data_year").alias("year"))


def run_crime_stream(spark: SparkSession, landing: str, agency_zips: DataFrame,
                     state_root: str, checkpoint: str) -> DataFrame:
    """Process every payload file landed under ``landing`` and return the crime rows."""
    schema = spark.read.parquet(landing).schema
    winners_table = VersionedTable(spark, f"{state_root}/winners")
    rows_table = VersionedTable(spark, f"{state_root}/rows")
    stream = spark.readStream.schema(schema).parquet(landing)

    def merge(batch: DataFrame, batch_id: int) -> None:
        old = read_base(winners_table, batch_id, WINNER_SCHEMA).select(*WINNER_COLUMNS)
        old_rows = read_base(rows_table, batch_id, ROWS_SCHEMA)
        known = old.select(*PAYLOAD_KEYS, newest_first().alias("known"))
        changed = latest_crime_payloads(batch).join(known, PAYLOAD_KEYS, "left").where(
            F.col("known").isNull() | (newest_first() > F.col("known"))).drop("known").persist()
        winners = old.join(changed, PAYLOAD_KEYS, "left_anti").unionByName(
            changed.select(*WINNER_COLUMNS))
        kept = old_rows.join(_row_keys(changed), ["agency", "kind", "year"], "left_anti")
        new_rows = kept.select(*ROW_COLUMNS).unionByName(crime_rows(changed, agency_zips))
        rows_table.write(new_rows, batch_id + 1)
        winners_table.write(winners, batch_id + 1)
        changed.unpersist()

    query = (stream.writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return rows_table.read(ROWS_SCHEMA).select(*ROW_COLUMNS)
