"""Plan shape: no Python in the hot path, filters at the scan, per-ZIP windows."""

from __future__ import annotations

import re

from zipcast.operators.panel import build_panel
from zipcast.plans import jobs
from zipcast.plans.layers import HousingData, StoredLayers


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_no_python_udfs(spark, tiny):
    data = HousingData(spark, tiny)
    for name in ["zhvi", "zip_supply", "median_income", "unemployment", "crime",
                 "school_ratings", "mortgage_rates"]:
        text = plan_text(getattr(data, name)())
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_tracker_filters_reach_the_scan(spark, tiny):
    text = plan_text(HousingData(spark, tiny).zip_supply())
    assert ("PushedFilters: [IsNotNull(region_type), IsNotNull(property_type), "
            "EqualTo(region_type,zip code), EqualTo(property_type,All Residential)]") in text


def test_windows_and_aggregates_per_zip_move_no_row(spark, tiny):
    for job in (jobs.price_momentum, jobs.driver_lags, jobs.rolling_stats, jobs.rolling_macro,
                jobs.year_over_year, jobs.zip_market_scorecard, jobs.latest_snapshot):
        text = plan_text(job(spark, tiny))
        assert "Exchange" not in text and "Bucketed: true" in text, job.__name__


def test_tables_that_grow_with_the_regions_are_not_broadcast(spark, tiny):
    data = HousingData(spark, tiny)
    for name in ["zip_supply", "school_ratings", "crime"]:
        assert "BroadcastExchange" not in plan_text(getattr(data, name)()), name


def test_crime_bodies_are_parsed_once(spark, tiny):
    text = plan_text(HousingData(spark, tiny).crime())
    assert len(re.findall(r"^Arguments: explode.*from_json", text, re.M)) == text.count("from_json(") == 1


def test_panel_broadcasts_only_what_the_calendar_bounds(spark, tiny):
    text = plan_text(build_panel(**StoredLayers(spark, tiny).panel_inputs()))
    assert len(re.findall(r"BroadcastExchange \(\d+\)", text)) == 1
    assert "BroadcastHashJoin" in text
