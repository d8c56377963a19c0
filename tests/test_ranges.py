"""Ranges of forecasts. All home values are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from zipcast.models.forest import ForestSettings, fit_forest
from zipcast.models.ranges import forecast_ranges, range_coverage
from zipcast.models.split import model_rows
from zipcast.operators.features import build_master
from zipcast.schemas import PANEL_COLUMNS

TARGET = "target_zhvi_3m"


@pytest.fixture(scope="module")
def master(spark):
    """Twenty ZIPs of steady growth; it is far less certain where inventory is high."""
    draw, rows = random.Random(5), []
    for z in range(20):
        value, noisy = draw.uniform(1e5, 5e5), z % 2
        for k in range(12 * 9):
            value *= 1.004 + draw.gauss(0, 0.02 if noisy else 0.002)
            known = {"zipcode": f"{z:05}", "year": 2017 + k // 12, "month": k % 12 + 1, "zhvi": value,
                     "inventory": 100.0 + 900 * noisy}
            rows.append(tuple(known.get(c, 1.0) for c in PANEL_COLUMNS))
    kinds = {"zipcode": "string", "year": "int", "month": "int"}
    panel = spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'double')}" for c in PANEL_COLUMNS))
    return build_master(panel).cache()


@pytest.fixture(scope="module")
def model(master):
    train = model_rows(master, TARGET).where("split = 'train'")
    return fit_forest(train, ForestSettings(num_trees=30, max_depth=6, features_per_split="0.5"))


def test_ranges_hold_four_in_five_later_values(master, model):
    ranges = forecast_ranges(master, {TARGET: model}).cache()
    assert ranges.count() == master.where("year >= 2023").count()
    assert ranges.where("low IS NULL OR high IS NULL OR low > high").count() == 0
    found = range_coverage(ranges).first()
    assert found.n_known == 20 * 33 and 0.7 < found.inside < 0.9
    assert found.inside + found.below + found.above == pytest.approx(1)
    width = ranges.groupBy((F.col("zipcode") % 2).alias("noisy")).agg(F.avg(F.expr("high / low - 1")).alias("width"))
    calm, noisy = (r.width for r in width.orderBy("noisy").collect())
    assert noisy > 1.5 * calm  # not in full proportion: the forest looks for alike values, not for alike growth


def test_later_labels_do_not_change_a_range(master, model):
    from_2023 = F.col("year") * 12 + F.col("month") + 3 > 2023 * 12
    later = master.withColumn(TARGET, F.when(from_2023, 1.0).otherwise(F.col(TARGET)))
    columns = ["zipcode", "year", "month", "prediction", "low", "high"]
    before, after = (
        {tuple(r)[:3]: tuple(r)[3:] for r in forecast_ranges(m, {TARGET: model}).select(columns).collect()}
        for m in (master, later))
    assert before.keys() == after.keys()
    assert all(after[k] == pytest.approx(before[k]) for k in before)
