"""Hand-worked cases of refreshes, rejected records, leak-free rows and backtests.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from zipcast.functions.columns import rows_digest
from zipcast.models.split import leak_free_training_set, time_split
from zipcast.operators.features import build_master
from zipcast.operators.panel import build_panel
from zipcast.plans import jobs
from zipcast.plans.refresh import master_changes, refresh_master
from zipcast.plans.storage import VersionedTable
from zipcast.schemas import MASTER_COLUMNS, PROCESSED_SCHEMAS
from zipcast.sources import rejects


def master(spark, rows: list[dict]):
    """Master rows of ZIP 75201 with every measure 1 unless given."""
    blank = dict.fromkeys(MASTER_COLUMNS, 1.0) | {"zipcode": "75201", "quarter": 1}
    return spark.createDataFrame([tuple((blank | r)[c] for c in MASTER_COLUMNS) for r in rows],
                                 PROCESSED_SCHEMAS["master"])


def months(first: int, last: int, skip: tuple[int, ...] = ()) -> list[dict]:
    """One row per month; months count from January 2022 = 1, which is also the value."""
    return [{"year": 2022 + (m - 1) // 12, "month": (m - 1) % 12 + 1, "zhvi": float(m)}
            for m in range(first, last + 1) if m not in skip]


def test_rows_whose_label_is_a_test_month_are_purged(spark):
    out = leak_free_training_set(master(spark, months(1, 18)))
    split = {(r.month, r.split) for r in out.where("target = 'target_zhvi_3m' AND year = 2022").collect()}
    assert split == {(7, "train"), (8, "train"), (9, "train"), (10, "purged"), (11, "purged"),
                     (12, "purged")}
    first = out.where("target = 'target_zhvi_6m' AND year = 2022 AND month = 7").first()
    assert (first.zhvi_lag1m, first.zhvi_lag3m, first.zhvi_lag6m, first.label) == (6, 4, 1, 13)
    assert first.split == "purged"


def test_gaps_are_not_stepped_over(spark):
    out = leak_free_training_set(master(spark, months(1, 18, skip=(6,))))
    kept = {r.month for r in out.where("target = 'target_zhvi_3m' AND year = 2022").collect()}
    assert kept == {8, 10, 11}  # 7, 9 and 12 would need June as a lag


def test_changed_rows(spark):
    before = master(spark, [{"year": 2022, "month": 1, "zhvi": 5.0, "inventory": None},
                            {"year": 2022, "month": 2, "zhvi": 1e6},
                            {"year": 2022, "month": 3, "zhvi": None}])
    after = master(spark, [{"year": 2022, "month": 1, "zhvi": 5.0},
                           {"year": 2022, "month": 2, "zhvi": 1e6 + 1e-5},
                           {"year": 2022, "month": 3, "zhvi": None},
                           {"year": 2022, "month": 4, "zhvi": 7.0}])
    assert sorted(tuple(r)[2:] for r in master_changes(before, after).collect()) == [
        (1, "changed", 5.0, 5.0), (4, "added", None, 7.0)]


def test_a_refresh_builds_only_changed_zips(spark, small, scratch_dir, monkeypatch):
    inputs = jobs.layers(spark, small).panel_inputs()
    table, built = VersionedTable(spark, f"{scratch_dir}/master"), []

    def spy(**tables):
        built.append({r.zipcode for r in tables["zhvi"].select("zipcode").distinct().collect()})
        return build_panel(**tables)

    monkeypatch.setattr("zipcast.plans.refresh.build_panel", spy)

    def refresh(inputs):
        changes = refresh_master(table, inputs).collect()
        whole = build_master(build_panel(**inputs))
        same = [F.count(F.lit(1)), rows_digest(whole.columns)]
        assert whole.agg(*same).first() == table.read().agg(*same).first()
        return {(r.zipcode, r.year, r.month): r.change for r in changes}

    first = refresh(inputs)
    zips = {key[0] for key in first}
    assert len(first) == table.read().count() and set(first.values()) == {"added"}
    assert refresh(inputs) == {} and table.current_version() == 1 and len(built) == 1

    # One new value, one ZIP that is gone, and one new school rating.
    priced, gone, schooled = sorted(zips)[:3]
    moved = inputs["zhvi"].withColumn("zhvi", F.when(
        (F.col("zipcode") == priced) & (F.col("year") == 2020) & (F.col("month") == 6), 1.0).otherwise(F.col("zhvi")))
    rating = spark.createDataFrame([(schooled, "made up", 2020, 99.0)], inputs["schools"].schema)
    changed = refresh(inputs | {"zhvi": moved.where(F.col("zipcode") != gone),
                                "schools": inputs["schools"].unionByName(rating)})
    assert built[-1] == {priced, schooled} and changed[priced, 2020, 6] == "changed"
    assert {key[0] for key in changed} == {priced, schooled} and table.current_version() == 2

    # A month's rate counts for all ZIPs with a value in it.
    rates = inputs["mortgage_rates"].where("year < 2026")
    refresh(inputs | {"mortgage_rates": rates})
    assert built[-1] >= {gone, priced, schooled} and table.current_version() == 3


def reasons(df) -> list:
    return sorted((r.reason or "" for r in df.collect()))


def test_rejected_tracker_rows(spark):
    tracker = spark.createDataFrame(
        [("zip code", "All Residential", "Zip Code: 75201"), ("zip code", "All Residential", "Zip Code: 7520"),
         ("zip code", "All Residential", "Zip Code: 99999"), ("zip code", "All Residential", None),
         ("place", "All Residential", "Dallas"), ("zip code", "Townhouse", "Zip Code: 1")],
        "region_type string, property_type string, region string")
    geo = spark.createDataFrame([("75201",), ("75201",), (None,)], "zcta5 string")
    assert reasons(rejects.judged_tracker(tracker, geo)) == ["", "no_zip", "no_zip", "unknown_zip"]


def test_rejected_crime_payloads(spark):
    def body(name: str, population: dict) -> str:
        month = {"01-2020": 1}
        return json.dumps({"offenses": {"rates": {f"{name} Offenses": month}, "actuals": {
            f"{name} Offenses": month, f"{name} Clearances": month}},
            "populations": {"population": {name: population}}})

    stamp, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    df = spark.createDataFrame(
        [(1, "A", "A", 2020, "V", stamp, "{cut off"), (2, "A", "A", 2020, "V", later, body("A", {"01-2020": 9})),
         (3, "A", "A", 2021, "V", stamp, "{}"), (4, "A", "A", 2022, "V", stamp, body("A", {})),
         (5, "B", "B", 2020, "V", stamp, body("B", {"01-2020": 9})), (6, "B", "B", 2021, "V", stamp, "[")],
        "payload_id long, agency_ori string, agency_name string, data_year int, offense string, "
        "fetched_at timestamp, body string")
    bridge = spark.createDataFrame([("A", "75201"), ("A", "75202")], "agency string, zipcode string")
    assert reasons(rejects.judged_crime(df, bridge)) == [
        "", "bad_body", "bad_body", "bad_body", "unmapped_agency"]


def test_rejects_are_counted_with_zeros(spark):
    labor = spark.createDataFrame([('{"status": "REQUEST_SUCCEEDED"}',), ('{"status": "FAILED"}',), ("oops",)],
                                  "body string")
    ratings = spark.createDataFrame([("1", 2018, "."), ("1", 2019, "80"), ("2", 2019, "."), ("3", 2019, None)],
                                    "campus_number string, rating_year int, overall_score string")
    directory = spark.createDataFrame([("'1", 2019, "x", " "), ("'2", 2019, "y", "75201")],
                                      "school_number string, vintage_year int, school_name string, school_zip string")
    judged = {"labor_payloads": rejects.judged_labor(labor),
              "school_ratings": rejects.judged_schools(ratings.where("campus_number != '1'"), directory)}
    counts = rejects.count_rejects(judged, rejects.rejected(judged))
    assert sorted(map(tuple, counts.collect())) == [
        ("labor_payloads", "failed_request", 3, 2), ("school_ratings", "blank_zip", 2, 0),
        ("school_ratings", "no_score", 2, 1)]
    assert reasons(rejects.judged_schools(ratings, directory)) == ["", "blank_zip", "no_score", "no_score"]
