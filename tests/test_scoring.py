"""Rows put through the arrays of a forest. All nodes and rows are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from zipcast.models.forest import ForestModel, ForestSettings, ModelStore, fit_forest, predict
from zipcast.models.scoring import Trees, leaf_moments, mixed_moments


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(600).select(
        F.col("id").cast("string").alias("zipcode"), F.lit(2020).alias("year"), F.lit(1).alias("month"),
        (F.xxhash64("id") % 100).cast("double").alias("a"), (F.xxhash64("id", F.lit(1)) % 7).cast("double").alias("b"),
    ).withColumn("label", F.abs("a") + F.col("b")).cache()


@pytest.fixture(scope="module")
def model(rows):
    return fit_forest(rows, ForestSettings(num_trees=6, max_depth=4, partitions=2), ["a", "b"])


def test_values_on_a_threshold_go_left_and_missing_ones_right():
    # Two trees: a split at 5 by the second feature, and a single leaf.
    trees = Trees(np.array([0, 3, 4]), np.array([1, 0, 0, 0], np.int16), np.array([1, 1, 2, 0], np.int32),
                  np.array([5.0, 10.0, 20.0, 7.0]))
    features = np.array([[0, 5.0], [0, 5.1], [0, np.nan], [0, np.inf]])
    assert [leaves.tolist() for leaves in trees.leaves(features)] == [[1, 2, 2, 2], [3, 3, 3, 3]]


def test_arrays_predict_what_the_stored_nodes_say(rows, model):
    nodes = {}
    for r in model.stages[-1].nodes.collect():
        nodes.setdefault(r.treeID, {})[r.nodeData.id] = r.nodeData

    def walk(tree: dict, features: tuple) -> float:
        node = tree[0]
        while node.leftChild >= 0:
            node = tree[node.leftChild if features[node.split.featureIndex] <= node.split.threshold else node.rightChild]
        return node.prediction

    for r in predict(model, rows).collect():
        assert r.prediction == pytest.approx(np.mean([walk(t, (r.a, r.b)) for t in nodes.values()]))


def test_trees_are_collected_only_to_score_rows(spark, model, scratch_dir, monkeypatch):
    collected = []
    monkeypatch.setattr(Trees, "of", lambda nodes: collected.append(nodes))
    store = ModelStore(spark, f"file://{scratch_dir}/uncollected")
    store.save(model, "m")
    assert store.load("m").stages[-1].importances() == model.stages[-1].importances()
    assert not collected


def test_leaves_mix_the_values_of_their_rows(spark, rows, model):
    trees, features = model.stages[-1].trees, ["a", "b"]
    means, squares = leaf_moments(trees, rows, features, "label")
    found = rows.withColumn("m", mixed_moments(trees, spark.sparkContext.broadcast((means, squares)), features)).toPandas()
    values = found["label"].to_numpy()
    expected = np.zeros((2, len(values)))
    for leaves in trees.value.leaves(found[features].to_numpy()):
        same = leaves[:, None] == leaves
        expected += np.array([same @ values, same @ values ** 2]) / same.sum(axis=1)
    assert np.allclose([[m.mean for m in found["m"]], [m.square for m in found["m"]]], expected / 6)


def test_a_saved_forest_is_found_with_its_features(spark, rows, model, scratch_dir):
    store = ModelStore(spark, scratch_dir)
    store.save(model, "made-up")
    loaded = store.load("made-up").stages[-1]
    assert isinstance(loaded, ForestModel) and loaded.getInputCols() == ["a", "b"]
    assert loaded.nodes.count() == model.stages[-1].nodes.count()
    assert sum(loaded.importances()) == pytest.approx(1)
