"""Trees are the same however many rows a task takes on, and keep to their limits."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from zipcast.models.forest import ForestSettings, fit_forest, predict, rmse
from zipcast.models.trees import Growth, borders_of, grow_trees


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: the label follows ``a`` in steps, and ``b`` a little."""
    drawn = spark.range(3000).select(
        F.col("id").cast("string").alias("zipcode"), F.lit(2020).alias("year"), F.lit(1).alias("month"),
        (F.xxhash64("id") % 1000).cast("double").alias("a"), (F.xxhash64("id", F.lit(1)) % 7).cast("double").alias("b"))
    return drawn.withColumn("label", F.floor(F.col("a") / 100) * 50 + F.col("b")).cache()


def nodes_of(spark, model, folder: str) -> list:
    model.stages[-1].save(folder)
    return [tuple(r) for r in spark.read.parquet(f"{folder}/data").select(
        "treeID", "nodeData.rawCount", "nodeData.leftChild", "nodeData.split.featureIndex",
        F.round("nodeData.prediction", 6)).collect()]


@pytest.mark.parametrize("drawn", ["all", "0.5"])
def test_upper_part_and_tasks_make_one_tree(spark, rows, scratch_dir, drawn):
    small, large = (fit_forest(rows, ForestSettings(
        num_trees=10, max_depth=7, partitions=3, features_per_split=drawn, task_rows=n), ["a", "b"]) for n in (10**6, 400))
    found = [nodes_of(spark, m, os.path.join(scratch_dir, name)) for m, name in ((small, "small"), (large, "large"))]
    assert all(min(n for _, n, *_ in nodes) >= 5 for nodes in found)
    if drawn == "all":  # otherwise the features of a node depend on where it was split
        assert sorted((t, n, f, p) for t, n, _, f, p in found[0]) == sorted((t, n, f, p) for t, n, _, f, p in found[1])
    spread = rows.agg(F.stddev_pop("label")).first()[0]
    assert all(rmse(predict(m, rows)) < spread / 5 for m in (small, large))


def test_large_nodes_at_the_depth_limit_are_leaves(spark, rows, scratch_dir):
    model = fit_forest(rows, ForestSettings(num_trees=4, max_depth=1, partitions=2, task_rows=100), ["a", "b"])
    assert len(nodes_of(spark, model, os.path.join(scratch_dir, "flat"))) == 4 * 3


def test_no_task_grows_many_trees_on_long_tables(rows):
    growth = Growth(trees=64, depth=2, leaf_rows=5, split_rows=10, features_per_split=2, seed=42,
                    borders=[np.array([500.0]), np.array([3.0])], center=0.0)
    nodes, _ = grow_trees(rows, ["a", "b"], growth, n_rows=100_000, task_rows=10**6)
    by_task = nodes.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("tree").alias("trees"))
    found = [r.trees for r in by_task.collect()]
    assert sum(found) == 64 and max(found) <= 12


def test_borders_lie_between_values():
    assert borders_of(np.array([1.0, 1.0, 2.0, 4.0]), 64).tolist() == [1.5, 3.0]
    assert borders_of(np.arange(100.0), 4).tolist() == [24.5, 49.5, 74.5]
