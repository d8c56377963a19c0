"""Ranges for forecasts: how home values moved in months that the forest finds alike.

Every leaf of a forest holds training rows that its tree does not tell apart. How
much their home values grew up to the label is a distribution; the range of a
forecast comes from those of its leaves, mixed over all trees. It is as wide as
growth was uncertain there, and starts from the current value, so it is not bound
to the values that the forest was trained on.
"""

from __future__ import annotations

from functools import reduce
from statistics import NormalDist

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipcast.models.backtest import dated_rows
from zipcast.models.forest import model_features, predict
from zipcast.models.scoring import leaf_moments, mixed_moments
from zipcast.models.split import CUTOFF_YEAR, complete
from zipcast.schemas import KEYS

PROBABILITY = 0.8


def target_ranges(master: DataFrame, target: str, model: PipelineModel, cutoff_year: int,
                  probability: float) -> DataFrame:
    dated, features, trees = dated_rows(master, target, cutoff_year), model_features(model), model.stages[-1].trees
    # Labels known before the first forecast month: earlier than any row that gets a range.
    known = dated.where((F.col("label_month") < cutoff_year * 12) & F.expr("zhvi > 0 AND label > 0"))
    growth = leaf_moments(trees, known.withColumn("growth", F.log(F.col("label") / F.col("zhvi"))), features, "growth")
    asked = master.where((F.col("year") >= cutoff_year) & complete(features)).select(
        *KEYS, "zhvi", F.col(target).alias("actual"), *features)
    mixed = mixed_moments(trees, master.sparkSession.sparkContext.broadcast(growth), features)
    mean, square = F.col("growth.mean"), F.col("growth.square")
    reach = F.sqrt(F.greatest(square - mean * mean, F.lit(0.0))) * NormalDist().inv_cdf((1 + probability) / 2)
    ends = [F.col("zhvi") * F.exp(mean + side * reach) for side in (-1, 1)]
    return predict(model, asked).withColumn("growth", mixed).select(
        F.lit(target).alias("target"), *KEYS, "actual", "prediction",
        F.least(*ends).alias("low"), F.greatest(*ends).alias("high"))


def forecast_ranges(master: DataFrame, models: dict[str, PipelineModel], cutoff_year: int = CUTOFF_YEAR,
                    probability: float = PROBABILITY) -> DataFrame:
    """Forecast and range of every row from ``cutoff_year`` on that has all features.

    ``actual`` is the later home value, null while it is unknown. It should fall
    between low and high with the given probability, and below or above equally
    often. Ranges draw on no label from ``cutoff_year`` on.
    """
    return reduce(DataFrame.unionByName, [
        target_ranges(master, target, model, cutoff_year, probability) for target, model in models.items()])


def range_coverage(ranges: DataFrame) -> DataFrame:
    """Per target, the known later values and the shares of them inside, below and above their range."""
    def share(condition: str) -> F.Column:
        return F.avg(F.expr(condition).cast("double"))

    return ranges.where("actual IS NOT NULL").groupBy("target").agg(
        F.count(F.lit(1)).alias("n_known"), share("actual BETWEEN low AND high").alias("inside"),
        share("actual < low").alias("below"), share("actual > high").alias("above"))
