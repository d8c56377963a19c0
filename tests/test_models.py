"""Forecast models: small forests for speed; the properties hold at any size."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from zipcast.models.forest import ForestSettings, fit_forest, predict
from zipcast.models.split import model_rows, time_split
from zipcast.plans import jobs
from zipcast.schemas import LEVEL_TARGETS

SMALL_FOREST = ForestSettings(num_trees=20, max_depth=8, min_rows_leaf=5)


def test_no_split_has_fewer_rows_than_its_minimum(spark, small, scratch_dir):
    train = model_rows(jobs.master_of(spark, small), LEVEL_TARGETS[0]).where(F.col("split") == "train")

    def nodes(settings: ForestSettings):
        model = fit_forest(train, settings)
        folder = os.path.join(scratch_dir, f"forest-{settings.min_rows_split}")
        model.stages[-1].save(folder)
        return model, spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*").cache()

    settings = ForestSettings(num_trees=5, max_depth=8, min_rows_leaf=5)
    whole_model, whole = nodes(settings)
    cut_model, cut = nodes(replace(settings, min_rows_split=60))
    is_split = F.col("leftChild") >= 0
    assert whole.where(is_split).agg(F.min("rawCount")).first()[0] < 60
    assert cut.where(is_split).agg(F.min("rawCount")).first()[0] >= 60
    assert cut.where(~is_split).agg(F.min("rawCount")).first()[0] < 30  # leaves keep their own minimum
    # The large splits are those of the whole forest.
    columns = ["treeID", "rawCount", "prediction", "split"]
    large = [df.where(is_split & (F.col("rawCount") >= 60)).select(columns) for df in (whole, cut)]
    assert large[0].count() == large[1].count() and large[0].exceptAll(large[1]).count() == 0
    # The cut forest can be used, and is coarser.
    values = [predict(m, train).select("prediction").distinct().count() for m in (whole_model, cut_model)]
    assert 1 < values[1] < values[0]
