"""Streams, upserts and resumable appends: the same final table however rows arrive."""

from __future__ import annotations

import datetime as dt
import os

from compare import spark_rows
from pyspark.sql import functions as F

from zipcast.plans import jobs
from zipcast.plans.catalog import Publisher
from zipcast.plans.persist import write_and_check
from zipcast.plans.storage import VersionedTable, append_missing_partitions, upsert, write_attempt
from zipcast.schemas import TABLE_KEYS
from zipcast.sources.raw import read_raw
from zipcast.sources.tracker import zip_supply
from zipcast.streaming.crime import run_crime_stream
from zipcast.streaming.zip_supply import run_zip_supply_stream


def _row_key(row) -> tuple:
    return tuple(str(x) for x in row)


def same(a, b) -> bool:
    return sorted(spark_rows(a), key=_row_key) == sorted(spark_rows(b.select(*a.columns)),
                                                         key=_row_key)


def test_zip_supply_stream_matches_batch_in_any_batching(spark, tiny, scratch_dir):
    tracker = read_raw(spark, tiny, "market_tracker")
    geo = read_raw(spark, tiny, "zip_geo")
    landing = os.path.join(scratch_dir, "landing")
    state = os.path.join(scratch_dir, "state")
    ck = os.path.join(scratch_dir, "ck")
    # Newer publications land first; older restatements arrive afterwards.
    newer = tracker.where(F.col("last_updated") >= "2020-01-01")
    older = tracker.where(F.col("last_updated") < "2020-01-01")
    newer.write.parquet(os.path.join(landing, "a"))
    first = run_zip_supply_stream(spark, os.path.join(landing, "*"), geo, state, ck)
    assert same(first, zip_supply(newer, geo))
    older.write.parquet(os.path.join(landing, "b"))
    older.limit(50).write.parquet(os.path.join(landing, "c"))  # a repeated delivery
    final = run_zip_supply_stream(spark, os.path.join(landing, "*"), geo, state, ck)
    assert same(final, zip_supply(tracker.unionByName(older.limit(50)), geo))
    assert same(final, zip_supply(tracker, geo))


def test_crime_stream_keeps_latest_fetch(spark, tiny, scratch_dir):
    pays = read_raw(spark, tiny, "crime_payloads")
    bridge = jobs.layers(spark, tiny).data.agency_zips()
    landing = os.path.join(scratch_dir, "landing")
    state = os.path.join(scratch_dir, "state")
    ck = os.path.join(scratch_dir, "ck")
    latest = pays.where(F.col("payload_id") % 2 == 0)
    rest = pays.where(F.col("payload_id") % 2 == 1)
    latest.write.parquet(os.path.join(landing, "a"))
    run_crime_stream(spark, os.path.join(landing, "*"), bridge, state, ck)
    rest.write.parquet(os.path.join(landing, "b"))
    final = run_crime_stream(spark, os.path.join(landing, "*"), bridge, state, ck)
    batch = jobs.ingest_crime(spark, tiny)
    assert same(final, batch)


def test_upsert_replaces_keys_and_is_idempotent(spark, tiny, scratch_dir):
    tracker = read_raw(spark, tiny, "market_tracker")
    geo = read_raw(spark, tiny, "zip_geo")
    cut = F.col("last_updated") < "2021-01-01"
    table = VersionedTable(spark, os.path.join(scratch_dir, "zip_supply"))
    table.write(zip_supply(tracker.where(cut), geo))
    batch = zip_supply(tracker.where(~cut), geo)
    once = upsert(table, batch, ["zipcode", "year", "month"])
    keys = ["zipcode", "year", "month"]
    assert once.count() == once.select(*keys).distinct().count()
    twice = upsert(table, batch, keys)
    assert same(once, twice)
    merged = zip_supply(tracker.where(cut), geo).join(batch.select(*keys), keys, "left_anti") \
        .unionByName(batch)
    assert same(once, merged)


def test_upsert_rejects_repeated_batch_keys(spark, scratch_dir):
    table = VersionedTable(spark, os.path.join(scratch_dir, "t"))
    table.write(spark.createDataFrame([("a", 1)], "k string, v int"))
    bad = spark.createDataFrame([("b", 1), ("b", 2)], "k string, v int")
    try:
        upsert(table, bad, ["k"])
        raise AssertionError("a repeated key must fail")
    except ValueError:
        pass
    assert table.versions() == [1]


def test_missing_years_resume_without_doubling(spark, tiny, scratch_dir):
    store = os.path.join(scratch_dir, "crime_by_year")
    full = jobs.ingest_crime(spark, tiny)
    # A write without its commit marker counts as absent and is redone.
    half = full.where("year % 2 = 0")
    half.write.partitionBy("year").parquet(os.path.join(store, "attempt=astopped"))
    os.rename(os.path.join(store, "attempt=astopped", "_SUCCESS"), os.path.join(scratch_dir, "marker"))
    first = jobs.load_missing_years(spark, tiny, store)
    assert same(first, full)
    before = sorted(os.listdir(store))
    second = jobs.load_missing_years(spark, tiny, store)
    assert same(second, full)
    assert sorted(os.listdir(store)) == before


def test_a_year_without_rows_is_tried_again(spark, scratch_dir):
    landed = {2020: 2, 2021: 0}

    def build(years: list[int]):
        rows = [(y, n) for y in years for n in range(landed[y])]
        return spark.createDataFrame(rows, "year int, n int")

    def load():
        return sorted((r.year, r.n) for r in append_missing_partitions(
            spark, os.path.join(scratch_dir, "t"), "year", list(landed), build).collect())

    assert load() == [(2020, 0), (2020, 1)]
    landed.update({2020: 5, 2021: 1})
    assert load() == [(2020, 0), (2020, 1), (2021, 0)]


def test_repeated_tracker_rows_count_once(spark, scratch_dir):
    """Newest rows of 10, a verbatim repeat of it, and 20 sales give 15, however they arrive."""
    def sold(count: float, note: str | None = "a", other: str | None = None) -> tuple:
        return ("zip code", "All Residential", "TX", "Zip Code: 75201", dt.date(2020, 5, 1),
                dt.datetime(2020, 9, 1), float(count), float(count), None, note, other)

    columns = ("region_type string, property_type string, state_code string, region string, "
               "period_begin date, last_updated timestamp_ntz, homes_sold double, new_listings double, "
               "inventory double, note string, other string")
    geo = spark.createDataFrame([("75201",)], "zcta5 string")
    landing, state, ck = (os.path.join(scratch_dir, x) for x in ("landing", "state", "ck"))
    table = VersionedTable(spark, os.path.join(scratch_dir, "supply"))
    for number, batch in enumerate([[sold(10)], [sold(10), sold(20)], [sold(20), sold(10)]]):
        spark.createDataFrame(batch, columns).write.parquet(os.path.join(landing, str(number)))
        streamed = run_zip_supply_stream(spark, os.path.join(landing, "*"), geo, state, ck)
        whole = zip_supply(spark.read.parquet(os.path.join(landing, "*")), geo)
        stored = upsert(table, whole, ["zipcode", "year", "month"])
        want = [("75201", 2020, 5, 10.0 if not number else 15.0, 10.0 if not number else 15.0, None)]
        assert spark_rows(streamed) == spark_rows(whole) == spark_rows(stored) == want
    # Rows that differ in a column which is not used are two rows, also where nulls change places.
    moved = spark.createDataFrame([sold(10, "a", None), sold(10, None, "a"), sold(40)], columns)
    assert zip_supply(moved.union(moved), geo).first().sales_count == 20.0


def test_published_tables_keep_complete_unique_keys(spark, scratch_dir):
    publisher = Publisher(spark, f"{scratch_dir}/tables", "made_up_tables")
    rows = spark.createDataFrame(
        [("501", 2020, 1, 1.0), ("00501", 2020, 1, 2.0), ("00501", 2020, 2, None), (None, 2020, 1, 3.0)],
        "zipcode string, year int, month int, zhvi double")
    sales = spark.createDataFrame([("A, TX", 2020, 1, 5.0)], "metro string, year int, month int, sales_count double")

    def publish(zhvi):
        report = publisher.publish({"zhvi": lambda: zhvi, "sales": lambda: sales}).collect()
        return {r.table_name: (r.row_count, r.set_aside) for r in report}, publisher.files("zhvi").versions()

    empty = dict.fromkeys(TABLE_KEYS, (0, 0))
    want = empty | {"zhvi": (2, 2), "sales": (1, 0)}
    assert publish(rows) == (want, [1, 2])
    assert publish(rows) == (want, [1, 2])  # a repeated run writes nothing
    assert publish(rows.limit(0))[0]["zhvi"] == (2, 0)  # nor does an empty source
    stored = spark.table("made_up_tables.zhvi")
    assert spark_rows(stored.orderBy("month")) == [("00501", 2020, 1, 2.0), ("00501", 2020, 2, None)]
    assert spark.table("made_up_tables.master").columns[-1] == "target_zhvi_6m_pct"
    for table in TABLE_KEYS:
        spark.sql(f"DROP TABLE made_up_tables.{table}")
    # Another session finds the files again.
    assert publish(rows) == (want, [1, 2])


def test_persist_round_trip_and_empty_master(spark, tiny):
    from zipcast.plans.layers import Region, StoredLayers
    from zipcast.plans.persist import persist_and_check
    from zipcast.plans.storage import list_dirs

    out = {r.table_name: r for r in persist_and_check(StoredLayers(spark, tiny)).collect()}
    assert set(out) == {"zhvi", "zip_supply", "mortgage_rates", "unemployment",
                        "median_income", "school_ratings", "crime", "master"}
    assert all(r.same for r in out.values()) and out["master"].row_count > 0
    # A region with no ZIPs gives an empty master: the job fails and saves none.
    empty = StoredLayers(spark, tiny, Region(state="no such state"))
    try:
        persist_and_check(empty)
        raise AssertionError("an empty master must fail")
    except ValueError:
        pass
    assert "master" not in list_dirs(spark, f"{empty.root}/persisted")


def test_one_changed_row_is_found(spark, scratch_dir, monkeypatch):
    rows = spark.createDataFrame([(1, None), (1, None), (2, 0.5)], "a int, b double")
    assert write_and_check(rows, f"{scratch_dir}/a") == (3, True)
    changed = spark.createDataFrame([(1, None), (2, None), (2, 0.5)], "a int, b double")
    monkeypatch.setattr("zipcast.plans.persist.write_attempt", lambda df, folder: (
        df.count(), write_attempt(changed, folder))[1])
    assert write_and_check(rows, f"{scratch_dir}/b") == (3, False)


def test_parameterized_sql(spark, tiny):
    out = jobs.sql_query(spark, tiny, "SELECT count(*) AS n FROM master WHERE year >= :y",
                         {"y": 2020})
    want = jobs.master_of(spark, tiny).where(F.col("year") >= 2020).count()
    assert out.first().n == want
