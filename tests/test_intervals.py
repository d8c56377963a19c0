"""Intervals of forecast errors against a plain bootstrap. All forecasts are made up."""

from __future__ import annotations

import numpy as np
import pytest

from zipcast.models.intervals import MEASURES, error_intervals, zip_errors


def test_intervals_equal_a_plain_bootstrap(spark):
    draw, rows = np.random.default_rng(6), []
    for z in range(40):  # the forecasts of a ZIP are wrong in the same direction
        bias = draw.normal(0, 5)
        for _ in range(draw.integers(1, 30)):
            label = draw.normal(100, 9)
            rows.append(("3m", f"z{z}", label, label + bias + draw.normal(), label + draw.normal(0, 8)))
    rows.append(("6m", "only", 10.0, 7.0, 5.0))
    scored = spark.createDataFrame(
        [tuple(map(lambda x: float(x) if isinstance(x, np.floating) else x, r)) for r in rows],
        "target string, zipcode string, label double, prediction double, zhvi double")
    found = {(r.target, r.measure): r for r in error_intervals(zip_errors(scored)).collect()}
    assert [tuple(found["6m", m])[2:] for m in MEASURES] == [(1, 3, 3, 3), (1, 5, 5, 5), (1, 2, 2, 2)]

    zips = [[r for r in rows if r[1] == f"z{z}"] for z in range(40)]
    sums = np.array([[len(z), sum((r[2] - r[3]) ** 2 for r in z), sum((r[2] - r[4]) ** 2 for r in z)] for z in zips])

    def measured(total: np.ndarray) -> np.ndarray:
        model, naive = np.sqrt(total[..., 1] / total[..., 0]), np.sqrt(total[..., 2] / total[..., 0])
        return np.stack([model, naive, naive - model], -1)

    samples = measured(sums[draw.integers(0, 40, (50_000, 40))].sum(axis=1))
    for k, name in enumerate(MEASURES):
        r, (low, high) = found["3m", name], np.percentile(samples[:, k], [2.5, 97.5])
        assert r.n_zips == 40 and r.value == pytest.approx(measured(sums.sum(axis=0))[k])
        assert abs(r.low - low) < 0.1 * (high - low) and abs(r.high - high) < 0.1 * (high - low)
