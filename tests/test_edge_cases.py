"""Small hand-built inputs for the rules the jobs must keep. All values are made up."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from zipcast.functions.columns import first_five_digits, normalize_zip
from zipcast.models.forecast import forecast_change
from zipcast.models.split import expanding_folds
from zipcast.operators import features
from zipcast.operators.panel import build_panel, crime_summary, school_summary
from zipcast.sources import payloads, rates, wide


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()] if cols else [tuple(r) for r in df.collect()]


def test_wide_months_keep_gaps(spark):
    df = spark.createDataFrame(
        [("501", 100.0, 120.0, None)],
        "region_name string, m_2020_01_31 double, m_2020_03_31 double, m_2020_04_30 double")
    out = wide.zip_series(df, "zhvi").orderBy("month")
    assert rows(out) == [("00501", 2020, 1, 100.0), ("00501", 2020, 2, None),
                         ("00501", 2020, 3, 120.0), ("00501", 2020, 4, None)]


def test_region_published_twice_is_averaged(spark):
    df = spark.createDataFrame([("75201.0", 100.0), ("75201", 300.0)],
                               "region_name string, m_2020_01_31 double")
    assert rows(wide.zip_series(df, "zhvi")) == [("75201", 2020, 1, 200.0)]


def test_weekly_rates_to_months(spark):
    sheet = spark.createDataFrame(
        [("Week", "30yr", None), ("2020-01-02", "3.0", None), ("2020-01-09", "4.0", None),
         ("2020-03-05", "5.0", None), ("2020-04-02", None, None), ("2020-04-09", " ", None),
         ("footer note", None, None)],
        "c0 string, c1 string, c2 string")
    for i in range(3, 9):
        sheet = sheet.withColumn(f"c{i}", F.lit(None).cast("string"))
    out = rates.monthly_mortgage_rates(sheet).orderBy("year", "month")
    assert rows(out) == [(2020, 1, 3.5), (2020, 2, None), (2020, 3, 5.0)]


def test_labor_periods(spark):
    body = {"status": "REQUEST_SUCCEEDED", "Results": {"series": [{"data": [
        {"year": "2020", "period": "M01", "value": "4.5"},
        {"year": "2020", "period": "M02", "value": "-"},
        {"year": "2020", "period": "M13", "value": "4.0"},
        {"year": "2020", "period": "A01", "value": "4.0"}]}]}}
    df = spark.createDataFrame([(1, "48001", json.dumps(body), dt.datetime(2024, 1, 1))],
                               "payload_id bigint, county_geoid string, body string, "
                               "fetched_at timestamp_ntz")
    out = payloads.flatten_labor_series(df).orderBy("month")
    assert rows(out, "month", "unemployment_rate") == [(1, 4.5), (2, None)]


def crime_payload(spark, name, population_months):
    months = ["01-2020", "02-2020"]
    body = {"offenses": {"rates": {f"{name} Offenses": {m: 1.5 for m in months}},
                         "actuals": {f"{name} Offenses": {m: 10 for m in months},
                                     f"{name} Clearances": {m: None for m in months}}},
            "populations": {"population": {name: {m: 100 for m in population_months}}}}
    return spark.createDataFrame(
        [(1, "AG0000001", name, 2020, "V", dt.datetime(2024, 1, 1), json.dumps(body)),
         (2, "AG0000002", name, 2020, "V", dt.datetime(2024, 1, 1), '{"offenses": {"rat')],
        "payload_id bigint, agency_ori string, agency_name string, data_year int, "
        "offense string, fetched_at timestamp_ntz, body string")


def test_crime_payload_missing_month_yields_nothing(spark):
    assert payloads.flatten_crime_summary(crime_payload(spark, "Town PD", ["01-2020"])).count() == 0
    full = payloads.flatten_crime_summary(crime_payload(spark, "Town PD", ["01-2020", "02-2020"]))
    assert rows(full, "payload_id", "month", "offenses", "clearances") == [
        (1, 1, 10.0, None), (1, 2, 10.0, None)]


def test_crime_fans_out_to_every_zip(spark):
    bridge = spark.createDataFrame([("AG0000001", "75201"), ("AG0000001", "75202")],
                                   "agency string, zipcode string")
    out = payloads.crime_rows(crime_payload(spark, "Town PD", ["01-2020", "02-2020"]), bridge)
    got = sorted(rows(out.where(F.col("month") == 1), "zipcode", "offenses"))
    assert got == [("75201", 10.0), ("75202", 10.0)]


def test_zip_text(spark):
    df = spark.createDataFrame([("501",), ("75201.0",), ("123456",)], "z string")
    assert [r[0] for r in df.select(normalize_zip("z")).collect()] == ["00501", "75201", "123456"]
    df = spark.createDataFrame([("Zip Code: 75201",), ("none",), ("75201-1234",)], "z string")
    assert [r[0] for r in df.select(first_five_digits("z")).collect()] == ["75201", None, "75201"]


def test_income_carries_last_vintage(spark):
    header = ["NAME", "B19013_001E", "B01003_001E", "ucgid"]
    body = json.dumps([header, ["ZCTA5 75201", "50000", "10", "x"],
                       ["ZCTA5 75202", "-666666666", "20", "y"],
                       ["ZCTA5 75203", None, "30", "z"]])
    df = spark.createDataFrame([(1, 2024, dt.datetime(2025, 1, 1), body)],
                               "payload_id bigint, vintage_year int, fetched_at timestamp_ntz, "
                               "body string")
    out = payloads.median_income(df, 2024, 2026).orderBy("zipcode", "year")
    assert rows(out) == [("75201", 2024, 50000.0, 10.0), ("75201", 2025, 50000.0, 10.0),
                         ("75201", 2026, 50000.0, 10.0), ("75203", 2024, None, 30.0),
                         ("75203", 2025, None, 30.0), ("75203", 2026, None, 30.0)]


def test_schools_and_crime_aggregates(spark):
    schools = spark.createDataFrame(
        [("75201", "a", 2020, 80.0), ("75201", "b", 2020, 90.0), ("75201", "c", 2020, None),
         ("75201", "a", 2021, None), (None, "d", 2020, 10.0)],
        "zipcode string, campus_id string, year int, score double")
    got = sorted(rows(school_summary(schools)))
    assert got == [("75201", 2020, 85.0, 90.0, 2.0), ("75201", 2021, None, None, 0.0)]
    crime = spark.createDataFrame(
        [("violent", "75201", "A", 2020, 1, 10.0, 1.0, None),
         ("violent", "75201", "B", 2020, 1, 30.0, 2.0, None)],
        "kind string, zipcode string, agency string, year int, month int, "
        "offenses_per_100k double, offenses double, clearances double")
    r = crime_summary(crime).first()
    assert (r["violent_offenses_per_100k"], r["violent_clearances"], r["property_offenses"]) \
        == (40.0, 0.0, None)


def test_panel_inner_income_and_fill(spark):
    zhvi = spark.createDataFrame(
        [("75201", 2019, 12, 100.0), ("75201", 2020, 1, 110.0), ("75201", 2021, 1, 120.0)],
        "zipcode string, year int, month int, zhvi double")
    empty_supply = spark.createDataFrame([], "zipcode string, year int, month int, "
                                         "sales_count double, new_listings double, inventory double")
    macro = spark.createDataFrame([], "year int, month int, mortgage_rate double")
    unemp = spark.createDataFrame([], "year int, month int, unemployment_rate double")
    income = spark.createDataFrame([("75201", 2019, 5.0, 1.0), ("75201", 2021, None, 2.0)],
                                   "zipcode string, year int, median_income double, "
                                   "total_population double")
    schools = spark.createDataFrame([], "zipcode string, campus_id string, year int, score double")
    crime = spark.createDataFrame([], "kind string, zipcode string, agency string, year int, "
                                  "month int, offenses_per_100k double, offenses double, "
                                  "clearances double")
    panel = build_panel(zhvi, empty_supply, macro, unemp, income, schools, crime)
    got = rows(panel.orderBy("year", "month"), "year", "median_income", "total_population")
    assert got == [(2019, 5.0, 1.0), (2021, 5.0, 2.0)]


def master_like(spark, values):
    data = [("75201", 2018 + (i // 12), i % 12 + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "zipcode string, year int, month int, zhvi double")


def test_fill_lag_and_targets(spark):
    df = master_like(spark, [None, 5.0, None, None, 7.0])
    filled = features.forward_fill(df).orderBy("year", "month")
    assert [r.zhvi for r in filled.collect()] == [None, 5.0, 5.0, 5.0, 7.0]
    gap = spark.createDataFrame([("75201", 2018, 12, 100.0), ("75201", 2020, 1, 90.0)],
                                "zipcode string, year int, month int, zhvi double")
    lagged = gap.select("year", features.lag_rows("zhvi", 1).alias("lag")).orderBy("year")
    assert rows(lagged) == [(2018, None), (2020, 100.0)]
    pct = master_like(spark, [100.0, 1.0, 1.0, 125.0]).select(
        "month", features.pct_change("zhvi", features.lead_rows("zhvi", 3)).alias("p"))
    assert pct.orderBy("month").first().p == pytest.approx(-20.0)


def test_rolling_needs_a_full_frame(spark):
    df = master_like(spark, [10.0, 20.0, 30.0, 40.0])
    out = df.select("month", features.trailing("zhvi", 3, F.avg).alias("m"),
                    features.trailing("zhvi", 3, F.stddev_samp).alias("s")).orderBy("month")
    assert rows(out) == [(1, None, None), (2, None, None), (3, None, None), (4, 20.0, 10.0)]


def test_affordability_and_change(spark):
    df = spark.createDataFrame([(250000.0, 6.0, 60000.0)],
                               "zhvi double, mortgage_rate double, median_income double")
    r = df.select(features.monthly_payment().alias("p"), features.affordability().alias("a")).first()
    assert r.p == pytest.approx(1199.10, abs=0.005)
    assert r.a == pytest.approx(0.23982, abs=5e-6)
    ch = spark.createDataFrame([(200000.0, 205000.0), (0.0, 5.0)],
                               "current_zhvi double, p double")
    assert [x[0] for x in ch.select(forecast_change("p")).collect()] == [2.5, None]


def test_expanding_folds_ten_months(spark):
    train = spark.createDataFrame([("z", 2020, m) for m in range(1, 11)],
                                  "zipcode string, year int, month int")
    folds = expanding_folds(train, 3).collect()
    by_fold = {f: (sorted(r.unit for r in folds if r.fold == f and r.role == "train"),
                   sorted(r.unit for r in folds if r.fold == f and r.role == "test"))
               for f in (1, 2, 3)}
    assert by_fold == {1: ([1, 2, 3, 4], [5, 6]), 2: ([1, 2, 3, 4, 5, 6], [7, 8]),
                       3: ([1, 2, 3, 4, 5, 6, 7, 8], [9, 10])}


def test_fill_never_crosses_zips(spark):
    df = spark.createDataFrame(
        [("00001", 2020, 1, 5.0), ("00002", 2020, 1, None), ("00002", 2020, 2, 7.0)],
        "zipcode string, year int, month int, zhvi double")
    out = {(r.zipcode, r.month): r.zhvi for r in features.forward_fill(df).collect()}
    assert out[("00002", 1)] is None and out[("00002", 2)] == 7.0


def test_later_months_do_not_change_earlier_features(spark):
    base = [("00001", 2020, m, 100.0 + m, 10.0 * m, 5.0, 3.0, 4.0) for m in range(1, 13)]
    schema = ("zipcode string, year int, month int, zhvi double, inventory double, "
              "new_listings double, mortgage_rate double, unemployment_rate double")
    changed = base[:-1] + [base[-1][:3] + (999.0, 0.0, 0.0, 0.0, 0.0)]

    def history(data):
        df = spark.createDataFrame(data, schema).withColumn("sales_count", F.lit(2.0))
        mom = features.price_momentum(df)
        roll = features.rolling_stats(df)
        lags = features.driver_lags(df)
        joined = mom.join(roll, ["zipcode", "year", "month"]).join(
            lags, ["zipcode", "year", "month"])
        return {r.month: tuple(r) for r in joined.where(F.col("month") < 12).collect()}

    assert history(base) == history(changed)
