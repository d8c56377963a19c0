"""Approximate nearest neighbours by cosine, from a tiny projected index.

Unit vectors are projected to a few dimensions with fixed Gaussian (2-stable)
directions. The squared projected distance of two vectors is then their squared
distance times a chi-square variable. A kd-tree over the projections hands out
leaves from near to far; their vectors are verified in full, until the
chi-square test says that a closer vector can hardly lie further out.

Rows are dealt into index blocks of bounded size and queries into query blocks,
and each pair of blocks is searched by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 8
CONFIDENCE = 0.98
LEAF_ROWS = 128
INDEX_ROWS = 8192
QUERY_ROWS = 2048


@cache
def chi_square_limit(confidence: float, degrees: int = DIMENSIONS) -> float:
    """The value that a chi-square variable stays below with this confidence."""

    def below(x: float) -> float:  # for even degrees
        terms = np.cumprod([1.0, *(x / 2 / k for k in range(1, degrees // 2))])
        return 1 - np.exp(-x / 2) * terms.sum()

    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < confidence else (low, middle)
    return high


@cache
def directions(size: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((size, DIMENSIONS))


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


class ProjectedTree:
    """Vectors in kd-tree order, with the projected box of each leaf."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        unit = vectors / lengths(vectors)[:, None]
        points = unit @ directions(vectors.shape[1])
        leaves, open_parts = [], [np.arange(len(ids))]
        while open_parts:
            part = open_parts.pop()
            if len(part) <= LEAF_ROWS:
                leaves.append(part)
                continue
            axis = np.ptp(points[part], axis=0).argmax()
            part = part[np.argpartition(points[part, axis], len(part) // 2)]
            open_parts += [part[: len(part) // 2], part[len(part) // 2 :]]
        self.leaves = [(ids[x], vectors[x], lengths(vectors[x])) for x in leaves]
        self.low = np.array([points[x].min(axis=0) for x in leaves])
        self.high = np.array([points[x].max(axis=0) for x in leaves])

    def search(self, own_id: int, query: np.ndarray, k: int, confidence: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of up to k nearest vectors but the query's own, nearest first."""
        length = lengths(query[None])[0]
        point = query / length @ directions(len(query))
        gaps = np.maximum(0, np.maximum(self.low - point, point - self.high))
        distances = (gaps * gaps).sum(axis=1)
        limit = chi_square_limit(confidence)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for leaf in np.argsort(distances, kind="stable"):
            # The squared distance of unit vectors is 2 - 2 * cosine. Rounding must
            # not end the search among vectors that are equal to the query.
            if len(ids) == k and distances[leaf] > limit * (2 - 2 * scores[-1]) + 1e-9:
                break
            leaf_ids, vectors, sizes = self.leaves[leaf]
            # Summed row by row, so that equal vectors get equal cosines.
            found = (vectors * query).sum(axis=1) / (sizes * length)
            near = leaf_ids != own_id
            if len(ids) == k:
                near &= found >= scores[-1]
            if near.any():
                ids, scores = np.concatenate([ids, leaf_ids[near]]), np.concatenate([scores, found[near]])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
        return ids, scores


def usable(vector: Column) -> Column:
    """Not null, not all zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def in_blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """One row per block of about `size` rows: its number, ids and vectors as bytes."""
    blocks = 1 + rows.count() // size

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(part["vector"].to_numpy()).astype(np.float64)
        return pd.DataFrame({name: part["block"].iloc[:1], f"{name}_ids": [part["id"].to_numpy(np.int64).tobytes()], f"{name}_vectors": [vectors.tobytes()]})

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    return dealt.groupBy("block").applyInPandas(pack, f"{name} long, {name}_ids binary, {name}_vectors binary")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """The k nearest rows of `vectors` for each row of `queries`, by cosine.

    Returns query_id, rank (from 1), the neighbour's key and score (the cosine
    of the original vectors in double precision), nearest first, ties to the
    smaller key. A row is no neighbour of itself. Fewer rows come back if there
    are fewer candidates. Vectors that are null, all zero or hold a null or a
    non-finite component take no part, nor do rows with a null key; repeated
    rows count once. All vectors must have the same number of components.
    """

    def prepared(frame: DataFrame) -> DataFrame:
        rows = frame.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).dropDuplicates(["id"])

    # Of equal vectors only the k + 1 smallest keys can be among the nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    index = prepared(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    pairs = in_blocks(index.drop("copy"), INDEX_ROWS, "part").crossJoin(in_blocks(prepared(queries), QUERY_ROWS, "asked"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, tree = None, None
        for batch in batches:
            for row in batch.itertuples():
                if row.part != number:
                    number, tree = row.part, ProjectedTree(*unpacked(row.part_ids, row.part_vectors))
                found = [
                    (asked, *tree.search(asked, query, k, confidence))
                    for asked, query in zip(*unpacked(row.asked_ids, row.asked_vectors))
                ]
                yield pd.DataFrame(
                    {
                        "query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                        "near_id": np.concatenate([f[1] for f in found]),
                        "score": np.concatenate([f[2] for f in found]),
                    }
                )

    found = pairs.mapInPandas(search, "query_id long, near_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "near_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("near_id").alias(key), "score")


def unpacked(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(vectors, np.float64).reshape(len(numbers), -1)
