"""Jobs for single counties, metros and ZIPs, against plain versions. All figures are made up."""

from __future__ import annotations

import math
import random

import pytest

from zipcast.models.forest import ForestSettings, ModelStore, model_features
from zipcast.models.year_ahead import TARGET, forecast_year_ahead, year_ahead_rows
from zipcast.operators.comparable import comparable_zips
from zipcast.operators.counties import build_county_masters
from zipcast.plans import jobs
from zipcast.schemas import ADDITIONAL_FACTORS, MARKET_INFORMATION, MASTER_COLUMNS, MODEL_FEATURES
from zipcast.schemas import PROCESSED_SCHEMAS

FEW_TREES = ForestSettings(num_trees=3, max_depth=4, partitions=2)


def test_each_county_has_its_own_unemployment_rate(spark):
    rows = [dict.fromkeys(MASTER_COLUMNS) | {"zipcode": z, "year": 2020, "month": m, "zhvi": 1.0, "unemployment_rate": 9.0}
            for z in ("00001", "00002", "00003") for m in (1, 2, 3)]
    master = spark.createDataFrame([tuple(r.values()) for r in rows], PROCESSED_SCHEMAS["master"])
    crosswalk = spark.createDataFrame(
        [("a", "00001"), ("a", "00001"), ("b", "00001"), ("b", "00002"), ("b", None), ("c", "7")],
        "county_geoid string, zcta5 string")
    unemployment = spark.createDataFrame(
        [("a", 2020, 1, 4.0), ("a", 2020, 2, None), ("a", 2020, 3, 5.0), ("c", 2020, 1, 6.0)],
        "county_geoid string, year int, month int, unemployment_rate double")
    found = build_county_masters(master, crosswalk, unemployment)
    assert found.columns == ["county_geoid", *MASTER_COLUMNS]
    assert sorted((r.county_geoid, r.zipcode, r.month, r.unemployment_rate, r.zhvi) for r in found.collect()) == [
        ("a", "00001", 1, 4.0, 1.0), ("a", "00001", 2, 4.0, 1.0), ("a", "00001", 3, 5.0, 1.0),
        *[("b", z, m, None, 1.0) for z in ("00001", "00002") for m in (1, 2, 3)]]


@pytest.mark.parametrize("block", [1000, 7])
def test_comparable_zips_equal_all_pairs(spark, block):
    draw = random.Random(3)
    names = ["current_zhvi", *MARKET_INFORMATION, *ADDITIONAL_FACTORS]
    points = {f"{z:05}": [None if draw.random() < 0.3 else float(draw.randint(0, 3)) for _ in names] for z in range(40)}
    for values in points.values():
        values[3] = 8.0  # the same everywhere, so it tells nothing
    points["00039"] = points["00038"]
    points["90000"] = [None] * len(names)  # cannot be compared
    snapshot = spark.createDataFrame(
        [(z, v[0], tuple(v[1:7]), tuple(v[7:])) for z, v in points.items()],
        "zipcode string, current_zhvi double, "
        f"market_information struct<{', '.join(f'{c}: double' for c in MARKET_INFORMATION)}>, "
        f"additional_factors struct<{', '.join(f'{c}: double' for c in ADDITIONAL_FACTORS)}>")

    scales = {}
    for k in range(len(names)):
        known = [v[k] for v in points.values() if v[k] is not None]
        mean = sum(known) / len(known)
        scales[k] = math.sqrt(sum((x - mean) ** 2 for x in known) / len(known))
    expected = {}
    for a, x in points.items():
        near = []
        for b, y in points.items():
            squares = [((x[k] - y[k]) / scales[k]) ** 2 for k in scales
                       if k != 3 and x[k] is not None and y[k] is not None]
            if a != b and squares:
                near.append((round(math.sqrt(sum(squares) / len(squares)), 9), b, len(squares)))
        expected[a] = near
    found = {}
    for r in comparable_zips(snapshot, block=block).orderBy("zipcode", "rank").collect():
        found.setdefault(r.zipcode, []).append((round(r.distance, 9), r.comparable_zipcode, r.shared_features))
    assert "90000" not in found and len(found) == 40
    for a, rows in found.items():
        assert len(rows) == 10 and set(rows) <= set(expected[a])
        # Distances that only differ in the last bits may change places.
        assert [r[0] for r in rows] == sorted(r[0] for r in expected[a])[:10]


def test_no_zips_have_no_comparable_ones(spark, tiny):
    assert comparable_zips(jobs.latest_snapshot(spark, tiny).where("false")).count() == 0


def test_year_ahead_forecasts_are_judged_on_rows_the_model_never_saw(spark, small, scratch_dir):
    master, store = jobs.master_of(spark, small), ModelStore(spark, scratch_dir)
    found = {r.zipcode: r for r in forecast_year_ahead(master, store, FEW_TREES).collect()}
    assert model_features(store.load(TARGET)) == MODEL_FEATURES
    history = {}
    for r in master.orderBy("zipcode", "year", "month").collect():
        history.setdefault(r.zipcode, []).append(r)
    assert set(found) == set(history)
    for zipcode, rows in history.items():
        r = found[zipcode]
        errors = [abs(later.zhvi - now.zhvi) for now, later in zip(rows, rows[12:])
                  if now.year >= 2023 and later.zhvi is not None and None not in [now[c] for c in MODEL_FEATURES]]
        assert (r.year, r.month, r.current_zhvi) == (rows[-1].year, rows[-1].month, rows[-1].zhvi)
        assert r.n_test_rows == len(errors) and (r.mae is None) == (not errors)
        assert r.naive_mae == (pytest.approx(sum(errors) / len(errors)) if errors else None)
        assert (r.status == "ok") == (r.prediction_12m is not None)
    trained = year_ahead_rows(master).where("label_month < 2023 * 12")
    assert trained.where("year >= 2023").isEmpty() and not trained.isEmpty()


def test_year_ahead_without_known_values(spark, small, scratch_dir):
    late = jobs.master_of(spark, small).where("year >= 2023")
    found = forecast_year_ahead(late, ModelStore(spark, scratch_dir), FEW_TREES).collect()
    assert found and all(r.prediction_12m is None and r.mae is None for r in found)
