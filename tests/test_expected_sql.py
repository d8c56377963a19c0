"""Processed tables, panel and master against independent DuckDB statements."""

from __future__ import annotations

import pytest
from compare import diff, duck

from zipcast.plans import expected_sql as ref
from zipcast.plans.layers import StoredLayers

CASES = [
    ("zhvi", ref.ZHVI_SQL),
    ("rent", ref.RENT_SQL),
    ("sales", ref.METRO_SALES_SQL),
    ("zip_supply", ref.ZIP_SUPPLY_SQL),
    ("mortgage_rates", ref.MORTGAGE_RATES_SQL),
    ("unemployment", ref.UNEMPLOYMENT_SQL),
    ("median_income", ref.MEDIAN_INCOME_SQL),
    ("school_ratings", ref.SCHOOL_RATINGS_SQL),
    ("crime", ref.CRIME_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_processed_tables_match(spark, request, which):
    base = request.getfixturevalue(which)
    layers = StoredLayers(spark, base)
    con = duck(base)
    for name, sql in CASES:
        assert diff(layers.table(name), con, sql) == [], name


@pytest.mark.parametrize("which", ["small", "odd"])
def test_panel_and_master_match(spark, request, which):
    base = request.getfixturevalue(which)
    layers = StoredLayers(spark, base)
    con = duck(base)
    assert diff(layers.panel(), con, ref.PANEL_SQL) == []
    assert diff(layers.master(), con, ref.MASTER_SQL) == []


def test_panel_keys_unique(spark, small):
    panel = StoredLayers(spark, small).panel()
    assert panel.count() == panel.select("zipcode", "year", "month").distinct().count()
    assert len(panel.columns) == 20


JOB_CASES = [
    "price_momentum", "driver_lags", "rolling_stats", "rolling_macro", "year_over_year",
    "price_to_income", "mortgage_affordability", "months_of_supply", "absorption_rate",
    "price_to_crime", "latest_snapshot", "lookup_period", "market_history", "price_history",
    "list_zipcodes", "profile_panel", "select_features", "time_split",
    "naive_forecast_metrics", "directional_accuracy", "preview_training_rows",
    "expanding_folds", "zip_market_scorecard", "top_price_momentum", "scan_county_crosswalk",
    "scan_lookup", "agency_zip_bridge", "unpivot_series", "scan_rate_sheet",
    "flatten_labor_series", "flatten_census_table", "flatten_crime_summary",
    "conform_school_ratings", "scan_campus_directory", "rent_yield",
]


@pytest.mark.parametrize("name", JOB_CASES)
def test_job_matches_its_statement(spark, small, name):
    from zipcast.plans import jobs

    sql = getattr(ref, f"{name.upper()}_SQL")
    assert diff(getattr(jobs, name)(spark, small), duck(small), sql) == []


def test_tracker_profile_estimate_within_five_percent(spark, small):
    from zipcast.plans import jobs

    exact = duck(small).sql("""
        SELECT region_type, CAST(year(period_begin) AS INT) AS year, count(*) AS row_count,
               count(DISTINCT region) AS regions,
               max(n) AS max_region_rows
        FROM (SELECT *, count(*) OVER (PARTITION BY region_type, year(period_begin), region) AS n
              FROM market_tracker)
        GROUP BY 1, 2""").fetchall()
    want = {(t, y): (rows, regions, top) for t, y, rows, regions, top in exact}
    got = jobs.approx_tracker_profile(spark, small).collect()
    assert len(got) == len(want)
    for r in got:
        rows, regions, top = want[(r.region_type, r.year)]
        assert (r.row_count, r.max_region_rows) == (rows, top)
        assert abs(r.approx_distinct_regions - regions) <= 0.05 * regions
