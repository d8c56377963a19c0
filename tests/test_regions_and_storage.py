"""Hand-worked regional figures, strict payloads, and stored results that notice new input."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from zipcast.operators.market import rent_to_price
from zipcast.operators.profile import profile_nulls
from zipcast.plans.storage import source_stamps
from zipcast.sources.payloads import flatten_crime_summary


def test_rent_to_price_keeps_every_master_row(spark):
    keys = "zipcode string, year int, month int"
    master = spark.createDataFrame([("1", 2020, 1, 300000.0), ("1", 2020, 2, 0.0), ("1", 2020, 3, 5.0)], f"{keys}, zhvi double")
    rent = spark.createDataFrame([("1", 2020, 1, 1500.0), ("1", 2020, 2, 9.0), ("2", 2020, 1, 9.0)], f"{keys}, rent double")
    rows = rent_to_price(master, rent).orderBy("month").collect()
    assert [r.rent_to_price_ratio for r in rows] == [0.005, None, None]
    assert [r.rent for r in rows] == [1500.0, 9.0, None]


def test_profile_nulls_lists_columns_with_nulls(spark):
    panel = spark.createDataFrame([(1, None, None), (2, 1.0, None)], "a int, b double, c double")
    assert [tuple(r)[1] for r in profile_nulls(panel).collect()] == [100.0, 50.0]


def test_text_after_a_crime_body_discards_the_payload(spark):
    months = {"01-2020": 1.0}
    body = json.dumps({"offenses": {"rates": {"X Offenses": months}, "actuals": {"X Offenses": months, "X Clearances": months}},
                       "populations": {"population": {"X": months}}})
    rows = [(1, body), (2, body + " xyz"), (3, "{}"), (4, body + "," + body), (5, None)]
    payloads = spark.createDataFrame(rows, "payload_id long, body string").select(
        "*", F.lit("o").alias("agency_ori"), F.lit("X").alias("agency_name"), F.lit("V").alias("offense"),
        F.lit(2020).alias("data_year"), F.lit(None).cast("timestamp_ntz").alias("fetched_at"))
    assert [r.payload_id for r in flatten_crime_summary(payloads).collect()] == [1]


def test_a_new_file_changes_the_key_of_stored_results(spark, scratch_dir):
    base = f"file://{scratch_dir}"
    spark.range(3).write.parquet(f"{base}/zip_geo.parquet")
    spark.range(3).write.parquet(f"{base}/rents.parquet")
    names = ["zip_geo", "rents", "absent"]
    before = source_stamps(spark, base, names)
    assert before == source_stamps(spark, base, names) and before["absent"] == ""
    spark.range(3).write.mode("append").parquet(f"{base}/zip_geo.parquet")
    after = source_stamps(spark, base, names)
    assert after["zip_geo"] != before["zip_geo"] and after["rents"] == before["rents"]
