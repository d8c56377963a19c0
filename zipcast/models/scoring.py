"""The trees of a fitted forest as arrays, and rows put through them in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACKED = "tree int, feature binary, left binary, value binary"


@dataclass
class Trees:
    """Nodes of all trees, tree after tree; ``starts`` tells where each begins and the last ends.

    ``left`` counts from the start of a tree. The right child follows the left one, and a
    leaf has itself there. ``value`` is the threshold of a split and the prediction of a leaf.
    """

    starts: np.ndarray
    feature: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, nodes: DataFrame) -> Trees:
        """Collects the trees of a stored forest: 14 bytes a node."""
        def pack(tree: pd.DataFrame) -> pd.DataFrame:
            tree = tree.sort_values("id")
            leaf = tree["left"] < 0
            return pd.DataFrame([(
                tree["tree"].iloc[0], tree["feature"].mask(leaf, 0).to_numpy(np.int16).tobytes(),
                tree["left"].mask(leaf, tree["id"]).to_numpy(np.int32).tobytes(),
                tree["threshold"].mask(leaf, tree["prediction"]).to_numpy(float).tobytes(),
            )], columns=["tree", "feature", "left", "value"])

        found = nodes.select(
            F.col("treeID").alias("tree"), "nodeData.id", "nodeData.prediction", F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.split.featureIndex").alias("feature"), F.col("nodeData.split.threshold").alias("threshold"),
        ).groupBy("tree").applyInPandas(pack, PACKED).toPandas().sort_values("tree")
        sizes = found["left"].map(len).to_numpy() // 4
        arrays = [np.frombuffer(b"".join(found[c]), t) for c, t in
                  (("feature", np.int16), ("left", np.int32), ("value", float))]
        return cls(np.concatenate([[0], np.cumsum(sizes)]), *arrays)

    def leaves(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """For one tree after the other, the place of each row's leaf among all nodes. Missing values go right."""
        wide = np.where(np.isnan(features), np.inf, features)
        first = np.arange(len(wide)) * wide.shape[1]
        wide = wide.ravel()
        for start, end in zip(self.starts, self.starts[1:]):
            feature, left = self.feature[start:end], self.left[start:end]
            border = np.where(left == np.arange(end - start), np.inf, self.value[start:end])
            at, before = np.zeros(len(first), np.int64), None
            while before is None or not np.array_equal(at, before):
                before = at
                at = left[before] + (wide[first + feature[before]] > border[before])
            yield start + at


def feature_columns(features: list[str]) -> list[Column]:
    return [F.col(c).cast("double").alias(f"f{i}") for i, c in enumerate(features)]


def mean_prediction(trees, features: list[str]) -> Column:
    """The mean of what the broadcast ``trees`` predict for a row."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        forest = trees.value
        for batch in batches:
            total = np.zeros(len(batch))
            for leaves in forest.leaves(batch.to_numpy(float)):
                total += forest.value[leaves]
            yield pd.Series(total / (len(forest.starts) - 1))

    return score(F.struct(*feature_columns(features)))


def leaf_moments(trees, rows: DataFrame, features: list[str], column: str) -> tuple[np.ndarray, np.ndarray]:
    """Mean and mean square of ``column`` over the rows of each leaf; NaN where a node has none.

    Every task adds up its own rows, so what is moved grows with the leaves and not with the rows.
    """
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = trees.value
        sums = np.zeros((3, len(forest.value)))
        for batch in batches:
            values = batch.pop(column).to_numpy(float)
            for start, end, leaves in zip(forest.starts, forest.starts[1:], forest.leaves(batch.to_numpy(float))):
                for total, v in zip(sums, (None, values, values * values)):
                    total[start:end] += np.bincount(leaves - start, v, end - start)
        for tree, (start, end) in enumerate(zip(forest.starts, forest.starts[1:])):
            if sums[0, start:end].any():
                yield pd.DataFrame({"tree": [tree], "sums": [sums[:, start:end].tobytes()]})

    def merge(key: tuple[int], parts: pd.DataFrame) -> pd.DataFrame:
        # In a fixed order, so that a repeated run adds up to the same digits.
        n, total, squares = np.sum([np.frombuffer(s) for s in sorted(parts["sums"])], axis=0).reshape(3, -1)
        with np.errstate(invalid="ignore"):
            return pd.DataFrame({"tree": [key[0]], "mean": [(total / n).tobytes()], "square": [(squares / n).tobytes()]})

    found = rows.select(*feature_columns(features), column).mapInPandas(add_up, "tree int, sums binary") \
        .groupBy("tree").applyInPandas(merge, "tree int, mean binary, square binary").toPandas()
    forest = trees.value
    means, squares = np.full((2, len(forest.value)), np.nan)
    for r in found.itertuples():
        own = slice(forest.starts[r.tree], forest.starts[r.tree + 1])
        means[own], squares[own] = np.frombuffer(r.mean), np.frombuffer(r.square)
    return means, squares


def mixed_moments(trees, moments, features: list[str]) -> Column:
    """``mean`` and ``square`` of a row: those of its leaves, averaged over the trees whose leaf has them."""
    @F.pandas_udf("mean double, square double")
    def mix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known, sums = np.zeros(len(batch)), np.zeros((2, len(batch)))
            for leaves in trees.value.leaves(batch.to_numpy(float)):
                found = [m[leaves] for m in moments.value]
                has = ~np.isnan(found[0])
                known += has
                for total, values in zip(sums, found):
                    total += np.where(has, values, 0.0)
            mean, square = sums / np.maximum(known, 1)
            yield pd.DataFrame({"mean": mean, "square": square})

    return mix(F.struct(*feature_columns(features)))
