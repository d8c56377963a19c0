"""Growing the trees of a forest.

A node with many rows is split by histograms: every partition counts its own rows, and
Spark adds up the counts. Once a node has few enough rows they are brought together, and
one task grows everything below it. Histograms of small nodes, which are far larger than
their rows, are thus never shipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BORDER_ROWS = 10_000  # rows whose values give the candidate thresholds
TREES_TOGETHER = 8  # trees that share one copy of a small training table
LONG_ROWS = 50_000  # from so many rows on, only half as many trees do, so that no task is left long after the others
NODES_AT_ONCE = 64  # nodes whose histograms a task holds at a time: few enough for a processor's cache

NODE = ("tree int, root int, id int, prediction double, rows bigint, total double, squares double, "
        "gain double, left int, feature int, threshold double")
NODE_COLUMNS = [c.split()[0] for c in NODE.split(", ")]


@dataclass(frozen=True)
class Growth:
    """What decides the trees, besides the rows."""

    trees: int
    depth: int
    leaf_rows: int
    split_rows: int
    features_per_split: int
    seed: int
    borders: list[np.ndarray]  # candidate thresholds per feature
    center: float  # taken from all labels, for exact sums

    @property
    def bins(self) -> int:
        return max(len(b) for b in self.borders) + 1

    def drawn_features(self, nodes: int, *place: int) -> np.ndarray:
        """The features that each of ``nodes`` may split by, in rising order."""
        n = len(self.borders)
        if self.features_per_split >= n:
            return np.tile(np.arange(n), (nodes, 1))
        drawn = np.random.default_rng([self.seed, *place]).random((nodes, n))
        return np.sort(np.argsort(drawn, axis=1)[:, :self.features_per_split], axis=1)


def features_to_draw(strategy: str, n: int) -> int:
    """How many of ``n`` features a split may use: all, sqrt, log2 or a fraction."""
    named = {"all": n, "sqrt": math.ceil(math.sqrt(n)), "log2": max(1, math.ceil(math.log2(n)))}
    return named[strategy] if strategy in named else math.ceil(float(strategy) * n)


def borders_of(values: np.ndarray, bins: int) -> np.ndarray:
    """Thresholds halfway between neighbouring values: all, or those closest to equal shares."""
    values = values[~np.isnan(values)]
    found, counts = np.unique(values, return_counts=True)
    middles, below = (found[:-1] + found[1:]) / 2, np.cumsum(counts)[:-1]
    if len(middles) < bins:
        return middles
    wanted = np.arange(1, bins) * len(values) / bins
    after = np.clip(np.searchsorted(below, wanted), 1, len(below) - 1)
    closer = wanted - below[after - 1] <= below[after] - wanted
    return np.unique(middles[after - closer])


def best_splits(counts: np.ndarray, totals: np.ndarray, leaf_rows: int) -> tuple[np.ndarray, ...]:
    """Per node, the place of the best feature, its last bin on the left, and the gain.

    ``counts`` and ``totals`` hold rows and summed labels by node, feature and bin. The gain
    is the fall in the summed squared error, and -inf if no split leaves enough rows.
    """
    left, left_total = counts.cumsum(2), totals.cumsum(2)
    n, total = left[:, :, -1:], left_total[:, :, -1:]
    left, left_total = left[:, :, :-1], left_total[:, :, :-1]
    right, right_total = n - left, total - left_total
    # In place, as these arrays are large beside a processor's cache.
    with np.errstate(divide="ignore", invalid="ignore"):
        gain, right_gain = left_total * left_total, np.square(right_total, out=right_total)
        gain /= left
        right_gain /= right
        gain += right_gain
        gain -= total ** 2 / n
    gain[np.minimum(left, right, out=right) < leaf_rows] = -np.inf
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(axis=1)
    return best // gain.shape[2], best % gain.shape[2], flat[np.arange(len(flat)), best]


def histograms(slot: np.ndarray, columns: np.ndarray, weight: np.ndarray, total: np.ndarray,
               chosen: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and summed labels by node, chosen feature and bin; ``columns`` holds the bins by feature and row."""
    found = np.empty((2, len(chosen), chosen.shape[1], bins))
    first, row, cell = slot * bins, np.arange(len(slot)), np.empty(len(slot), np.int64)
    for place, features in enumerate(chosen.T):
        same = (features == features[0]).all()
        np.add(first, columns[features[0]] if same else columns[features[slot], row], out=cell)
        for sums, values in zip(found, (weight, total)):
            sums[:, place] = np.bincount(cell, values, len(chosen) * bins).reshape(len(chosen), bins)
    return found[0], found[1]


def grow(binned: np.ndarray, label: np.ndarray, weight: np.ndarray, growth: Growth, tree: int,
         root: int = 0, level: int = 0) -> pd.DataFrame:
    """All nodes of one tree below and including ``root``, numbered level by level.

    Rows are kept in the order of their nodes, and in their own order within each.
    """
    kept = np.flatnonzero(weight)
    columns, label, weight = binned[kept].T.copy(), label[kept] - growth.center, weight[kept].astype(float)
    total = weight * label
    node, squares = np.zeros(len(kept), np.int64), total * label
    size, first, levels = 1, 0, []
    while size:
        n, s, q = (np.bincount(node, v, size) for v in (weight, total, squares))
        gain, left = np.full(size, -1.0), np.full(size, -1)
        feature, cut = np.full(size, -1), np.zeros(size, np.int64)
        can = (n >= growth.split_rows) & (q - s ** 2 / n > 1e-12 * q) & (level < growth.depth)
        chosen = growth.drawn_features(size, tree, root, level)
        nodes, starts = np.flatnonzero(can), np.searchsorted(node, np.arange(size + 1))
        for start in range(0, len(nodes), NODES_AT_ONCE):
            some = nodes[start:start + NODES_AT_ONCE]
            here = slice(starts[some[0]], starts[some[-1] + 1])
            # Nodes between them that can't be split are counted too, and left out afterwards.
            span = slice(some[0], some[-1] + 1)
            counts, totals = histograms(node[here] - some[0], columns[:, here], weight[here], total[here],
                                        chosen[span], growth.bins)
            if len(counts) > len(some):
                counts, totals = counts[some - some[0]], totals[some - some[0]]
            place, last, fall = best_splits(counts, totals, growth.leaf_rows)
            good = fall > 1e-12 * q[some]
            split = some[good]
            feature[split], cut[split] = chosen[split, place[good]], last[good]
            gain[split] = fall[good] / n[split]
        n_split = np.count_nonzero(feature >= 0)
        left[feature >= 0] = first + size + 2 * np.arange(n_split)
        levels.append((np.arange(first, first + size), n, s, q, gain, left, feature, cut))
        inner = np.flatnonzero((feature >= 0)[node])
        at = node[inner]
        child = left[at] - first - size + (columns.ravel().take(feature[at] * len(node) + inner) > cut[at])
        # Short integers are sorted in linear time.
        order = np.argsort(child.astype(np.uint16) if 2 * n_split < 2 ** 16 else child, kind="stable")
        inner, node = inner[order], child[order]
        columns = columns.take(inner, axis=1)  # much faster than an index
        weight, total, squares = weight[inner], total[inner], squares[inner]
        first, size, level = first + size, 2 * n_split, level + 1
    return node_table(growth, tree, root, *map(np.concatenate, zip(*levels)))


def node_table(growth: Growth, tree, root, number, n, s, q, gain, left, feature, cut) -> pd.DataFrame:
    """Nodes with their thresholds, and with sums over the labels as they were."""
    threshold = np.zeros(len(feature))
    for f, borders in enumerate(growth.borders):
        own = feature == f
        threshold[own] = borders[cut[own]]
    c = growth.center
    return pd.DataFrame({
        "tree": tree, "root": root, "id": number, "prediction": s / np.maximum(n, 1) + c, "rows": n.astype(np.int64),
        "total": s + n * c, "squares": q + 2 * c * s + n * c * c, "gain": gain, "left": left,
        "feature": feature, "threshold": threshold})[NODE_COLUMNS]


@dataclass
class Tops:
    """The upper parts of all trees, whose nodes have many rows.

    Arrays by tree and node; a node without a feature is an end, from where one task goes on.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, trees: int, nodes: list[dict]) -> Tops:
        width = 1 + max((n["left"] + 1 for n in nodes), default=0)
        found = cls(*(np.full((trees, width), -1, np.int32) for _ in range(3)))
        for n in nodes:
            for name in ("feature", "cut", "left"):
                getattr(found, name)[n["tree"], n["id"]] = n[name]
        return found

    def ends(self, tree: int, binned: np.ndarray) -> np.ndarray:
        """The end that each row comes to."""
        at = np.zeros(len(binned), np.int64)
        inner = np.flatnonzero(self.feature[tree, at] >= 0)
        while len(inner):
            node = at[inner]
            right = binned[inner, self.feature[tree, node]] > self.cut[tree, node]
            at[inner] = self.left[tree, node] + right
            inner = inner[self.feature[tree, at[inner]] >= 0]
        return at


def drawn_rows(batches: Iterator[pd.DataFrame], growth: Growth) -> Iterator[tuple[np.ndarray, ...]]:
    """Features as bins, labels, and how often each tree drew each row, with replacement.

    A partition draws the same each time it is read.
    """
    draw = np.random.default_rng([growth.seed, TaskContext.get().partitionId()])
    for batch in batches:
        binned = np.column_stack([
            np.searchsorted(b, batch.iloc[:, i].to_numpy()) for i, b in enumerate(growth.borders)]).astype(np.uint16)
        weight = np.minimum(draw.poisson(1.0, (len(batch), growth.trees)), 255).astype(np.uint8)
        yield binned, batch["label"].to_numpy(float), weight


def split_large(rows: DataFrame, growth: Growth, tops: Tops, large: dict[int, list[int]], level: int) -> list[dict]:
    """Splits the ``large`` nodes of each tree; all of them lie on ``level``."""
    n_features, bins = len(growth.borders), growth.bins

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {(t, n): np.zeros((3, n_features, bins)) for t, nodes in large.items() for n in nodes}
        for binned, label, weight in drawn_rows(batches, growth):
            label = label - growth.center
            for tree, nodes in large.items():
                ends = tops.ends(tree, binned)
                for node in nodes:
                    here = np.flatnonzero((ends == node) & (weight[:, tree] > 0))
                    w, y = weight[here, tree].astype(float), label[here]
                    for f in range(n_features):
                        for k, v in enumerate((w, w * y, w * y * y)):
                            sums[tree, node][k, f] += np.bincount(binned[here, f], v, bins)
        yield pd.DataFrame([(t, n, s.tobytes()) for (t, n), s in sums.items()], columns=["tree", "id", "sums"])

    def choose(key: tuple[int, int], parts: pd.DataFrame) -> pd.DataFrame:
        tree, node = map(int, key)
        # In a fixed order, so that a repeated run adds up to the same digits.
        sums = np.sum([np.frombuffer(s) for s in sorted(parts["sums"])], axis=0).reshape(3, 1, n_features, bins)
        n, s, q = sums[:, 0, 0].sum(axis=1)
        chosen = growth.drawn_features(1, tree, node, level)[0]
        place, last, fall = (v[0] for v in best_splits(sums[0][:, chosen], sums[1][:, chosen], growth.leaf_rows))
        good = fall > 1e-12 * q and level < growth.depth
        left_rows = sums[0, 0, chosen[place], :last + 1].sum()
        return pd.DataFrame([(tree, node, n, s, q, fall / n if good else -1.0, chosen[place] if good else -1,
                              last, left_rows)], columns=LARGE.replace(" double", "").replace(" int", "").split(", "))

    return [r.asDict() for r in rows.mapInPandas(count, "tree int, id int, sums binary").groupBy("tree", "id")
            .applyInPandas(choose, LARGE).orderBy("tree", "id").collect()]


LARGE = "tree int, id int, n double, s double, q double, gain double, feature int, cut int, left_rows double"


def grow_trees(rows: DataFrame, features: list[str], growth: Growth, n_rows: int,
               task_rows: int) -> tuple[DataFrame, bool]:
    """The nodes of all trees, one row each, and whether trees come in parts, to be ``numbered`` anew.

    ``root`` tells which end of the upper part a node hangs from; nodes of the upper parts
    have root -1. No task gets more than ``task_rows`` different rows of a node.
    """
    spark = rows.sparkSession
    rows = rows.select(*[F.col(c).cast("double") for c in features], F.col("label").cast("double"))
    upper, tops, level = [], Tops.of(growth.trees, []), 0
    width = dict.fromkeys(range(growth.trees), 1)
    # A tree draws each row once on average, so the drawn rows are at least the different ones.
    large = {t: [0] for t in width} if n_rows > task_rows else {}
    levels = {}
    while large:
        found, large = split_large(rows, growth, tops, large, level), {}
        level += 1
        for node in found:
            tree, node["left"] = node["tree"], -1
            if node["feature"] >= 0:
                node["left"], width[tree] = width[tree], width[tree] + 2
                for side, n in enumerate((node["left_rows"], node["n"] - node["left_rows"])):
                    levels[tree, node["left"] + side] = level
                    if n > task_rows:
                        large.setdefault(tree, []).append(node["left"] + side)
            upper.append(node)
        tops = Tops.of(growth.trees, [n for n in upper if n["feature"] >= 0])
    done = {(n["tree"], n["id"]) for n in upper if n["feature"] < 0}
    together = 1 if upper else TREES_TOGETHER if n_rows < LONG_ROWS else TREES_TOGETHER // 2

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partition = TaskContext.get().partitionId()
        for number, (binned, label, weight) in enumerate(drawn_rows(batches, growth)):
            for tree in range(0, growth.trees, together):
                own = weight[:, tree:tree + together]
                ends = tops.ends(tree, binned) if upper else np.zeros(len(binned), np.int64)
                order = np.argsort(ends, kind="stable")
                order = order[own[order].any(axis=1)]
                roots, starts = np.unique(ends[order], return_index=True)
                parts = [(tree, int(r), p) for r, p in zip(roots, np.split(order, starts[1:])) if (tree, r) not in done]
                yield pd.DataFrame(
                    [(t, r, partition, number, binned[p].tobytes(), label[p].tobytes(), own[p].tobytes())
                     for t, r, p in parts],
                    columns=["tree", "root", "partition", "number", "binned", "label", "weight"])

    def finish(key: tuple[int, int], parts: pd.DataFrame) -> pd.DataFrame:
        tree, root = map(int, key)
        parts = parts.sort_values(["partition", "number"])  # a repeated run adds up in the same order
        binned, label, weight = (np.frombuffer(b"".join(parts[c]), t) for c, t in
                                 (("binned", np.uint16), ("label", float), ("weight", np.uint8)))
        binned, weight = binned.reshape(len(label), -1), weight.reshape(len(label), -1)
        return pd.concat([grow(binned, label, weight[:, i], growth, tree + i, root, levels.get((tree, root), 0))
                          for i in range(weight.shape[1])])

    tasks = -(-growth.trees // together)
    grown = rows.mapInPandas(deal, "tree int, root int, partition int, number int, binned binary, label binary, weight binary") \
        .repartition(tasks, "tree", "root").groupBy("tree", "root").applyInPandas(finish, NODE)
    if not upper:
        return grown, False
    tables = [node_table(growth, n["tree"], -1, *(np.array([n[c]]) for c in
                                                  ("id", "n", "s", "q", "gain", "left", "feature", "cut"))) for n in upper]
    return grown.unionByName(spark.createDataFrame(pd.concat(tables), NODE)), True


def numbered(nodes: DataFrame) -> DataFrame:
    """The nodes with one numbering for each tree, without gaps and with children after their parents.

    What was grown from an end of the upper part comes after that part, its first node in place of the end.
    """
    sizes = nodes.groupBy("tree", "root").agg(F.count(F.lit(1)).alias("size"), F.count_if(F.col("left") >= 0).alias("splits"))
    upper = sizes.where("root < 0").select("tree", (1 + 2 * F.col("splits")).alias("upper"))
    before = F.sum(F.col("size") - 1).over(Window.partitionBy("tree").orderBy("root")) - (F.col("size") - 1)
    places = sizes.where("root >= 0").withColumn("before", before).join(upper, "tree", "left").select(
        "tree", "root", (F.col("before") + F.coalesce("upper", F.lit(1)) - 1).alias("shift"))

    def place(c: str) -> F.Column:
        moved = F.when(F.col("root") < 0, F.col(c)).when(F.col(c) > 0, F.col(c) + F.col("shift"))
        return moved.otherwise(F.col("root") if c == "id" else F.lit(-1)).cast("int").alias(c)

    return nodes.join(F.broadcast(places), ["tree", "root"], "left").select(
        *[place(c) if c in ("id", "left") else c for c in NODE_COLUMNS])
