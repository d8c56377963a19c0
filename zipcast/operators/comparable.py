"""ZIPs whose housing markets are alike.

Every ZIP is compared with all others, in blocks: a task meets two blocks of ZIPs
at a time and passes on only the nearest of each ZIP.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipcast.schemas import ADDITIONAL_FACTORS, MARKET_INFORMATION

BLOCK = 2048  # ZIPs of one block; two blocks take about 100 MB to compare


def scaled_features(snapshot: DataFrame) -> DataFrame:
    """zipcode and ``point``: value and signals by their mean and standard deviation.

    Both are taken over the ZIPs that have the feature. One with a single value
    throughout tells nothing apart and is left out.
    """
    names = ["current_zhvi", *MARKET_INFORMATION, *ADDITIONAL_FACTORS]
    flat = snapshot.select("zipcode", "current_zhvi", "market_information.*", "additional_factors.*")
    stats = flat.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in names
                       for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()
    telling = [c for c in names if stats[f"min_{c}"] != stats[f"max_{c}"]]
    return flat.select("zipcode", F.array(*[
        (F.col(c) - F.lit(stats[f"avg_{c}"])) / F.lit(stats[f"stddev_pop_{c}"]) for c in telling
    ]).cast("array<double>").alias("point"))


def nearest_in_block(asked: pd.DataFrame, others: pd.DataFrame, n: int) -> pd.DataFrame:
    """The ``n`` nearest of ``others`` to each ZIP of ``asked``, ties by ZIP."""
    others = others.sort_values("comparable_zipcode")
    a, b = np.array(asked["point"].tolist(), float), np.array(others["place"].tolist(), float)
    names, other_names = asked["zipcode"].to_numpy(), others["comparable_zipcode"].to_numpy()
    squares, shared = np.zeros((len(a), len(b))), np.zeros((len(a), len(b)), np.int32)
    for x, y in zip(a.T, b.T):
        difference = x[:, None] - y
        known = ~np.isnan(difference)
        squares += np.where(known, difference, 0) ** 2
        shared += known
    fits = (shared > 0) & (names[:, None] != other_names)
    distance = np.where(fits, np.sqrt(squares / np.maximum(shared, 1)), np.inf)
    first = np.argsort(distance, axis=1, kind="stable")[:, :n]
    row = np.repeat(np.arange(len(a)), first.shape[1])
    column = first.ravel()
    found = pd.DataFrame({
        "zipcode": names[row], "comparable_zipcode": other_names[column],
        "distance": distance[row, column], "shared_features": shared[row, column]})
    return found[fits[row, column]]


def comparable_zips(snapshot: DataFrame, n: int = 10, block: int = BLOCK) -> DataFrame:
    """For every ZIP of a snapshot, the ``n`` others that are most like it.

    The distance of two ZIPs is the root of the mean squared difference over the
    scaled features that both have; ``shared_features`` counts them. ZIPs that
    share none are not compared, so a ZIP can have fewer than ``n`` rows, or none.
    """
    points = scaled_features(snapshot)
    blocks = max(1, -(-points.count() // block))
    own = F.pmod(F.xxhash64("zipcode"), F.lit(blocks))
    each = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    placed = points.withColumn("own", own.cast("int")).withColumn("other", each)
    others = placed.withColumnsRenamed(
        {"zipcode": "comparable_zipcode", "point": "place", "own": "second", "other": "first"})
    found = placed.groupBy("own", "other").cogroup(others.groupBy("first", "second")).applyInPandas(
        lambda left, right: nearest_in_block(left, right, n),
        "zipcode string, comparable_zipcode string, distance double, shared_features int")
    order = Window.partitionBy("zipcode").orderBy("distance", "comparable_zipcode")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "zipcode", "rank", "comparable_zipcode", "distance", "shared_features")
