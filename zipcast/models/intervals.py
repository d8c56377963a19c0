"""How certain the errors of forecasts are, given that a ZIP's errors hang together.

A bootstrap over ZIPs: each sample draws as many ZIPs as there are, with
replacement, and counts all rows of a ZIP as often as it was drawn. Rows are
first summed per ZIP, so a sample costs one small row per ZIP.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES = 4000
MEASURES = ["rmse", "naive_rmse", "gain"]


def measures(rows: DataFrame, *by: str) -> DataFrame:
    """Root mean squared errors of the model and of no change, and the gain between them."""
    return rows.groupBy(*by).agg(
        F.sqrt(F.sum("model_error") / F.sum("n_rows")).alias("rmse"),
        F.sqrt(F.sum("naive_error") / F.sum("n_rows")).alias("naive_rmse"),
    ).withColumn("gain", F.col("naive_rmse") - F.col("rmse"))


def zip_errors(scored: DataFrame) -> DataFrame:
    """Rows and summed squared errors per target and ZIP.

    ``scored`` has target, zipcode, label, prediction and zhvi, the forecast of no change.
    """
    def squared(forecast: str) -> Column:
        return F.sum(F.pow(F.col("label") - F.col(forecast), F.lit(2)))

    return scored.groupBy("target", "zipcode").agg(
        F.count(F.lit(1)).alias("n_rows"), squared("prediction").alias("model_error"), squared("zhvi").alias("naive_error"))


def error_intervals(errors: DataFrame, samples: int = SAMPLES, seed: int = 42) -> DataFrame:
    """Per target and measure, its value over all rows and the 95% interval around it.

    ``errors`` comes from ``zip_errors``. The same samples serve all measures, and a
    repeated run draws them again.
    """
    # Fewer than 100,000 ZIPs exist: numbering and broadcasting them is cheap.
    place = F.row_number().over(Window.partitionBy("target").orderBy("zipcode")) - 1
    numbered = errors.withColumn("place", place)
    sizes = errors.groupBy("target").agg(F.count(F.lit(1)).alias("n_zips"))
    every_sample = sizes.select("*", F.explode(F.sequence(F.lit(1), F.lit(samples))).alias("sample"))
    drawn = every_sample.repartition("target", "sample").select(
        "*", F.explode(F.sequence(F.lit(1), F.col("n_zips"))).alias("draw"))
    drawn = drawn.select("target", "sample", F.pmod(F.xxhash64(F.lit(seed), "sample", "draw"), "n_zips").alias("place"))
    sampled = measures(drawn.join(F.broadcast(numbered), ["target", "place"]), "target", "sample")
    ends = sampled.unpivot(["target", "sample"], MEASURES, "measure", "drawn").groupBy("target", "measure").agg(
        F.percentile("drawn", 0.025).alias("low"), F.percentile("drawn", 0.975).alias("high"))
    values = measures(errors, "target").unpivot("target", MEASURES, "measure", "value")
    return values.join(ends, ["target", "measure"]).join(sizes, "target").select(
        "target", "measure", "n_zips", "value", "low", "high")
