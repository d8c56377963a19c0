"""Forecasts for stored master rows: a table of requests, or every ZIP's newest row."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipcast.models.forest import model_features, predict
from zipcast.models.split import complete
from zipcast.operators.market import newest_per_zip, resolve_period, snapshot_groups, top_n
from zipcast.schemas import KEYS, MASTER_COLUMNS

HORIZON_OUTPUT = {"target_zhvi_3m": "3m", "target_zhvi_6m": "6m"}


def forecast_change(prediction: str, current: str = "current_zhvi") -> Column:
    """(forecast - current) / current x 100 to 2 places; null unless current > 0."""
    change = (F.col(prediction) - F.col(current)) / F.col(current) * F.lit(100.0)
    return F.when((F.col(current) > 0) & F.col(prediction).isNotNull(), F.round(change, 2))


def score_rows(rows: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """Apply every horizon's model to the same rows in one pass.

    A row missing any model feature gets null predictions and status
    'incomplete'; nothing is imputed.
    """
    feats = sorted({f for m in models.values() for f in model_features(m)})
    out = rows.withColumn("status", F.when(complete(feats), "ok").otherwise("incomplete"))
    for target, model in models.items():
        out = predict(model, out, f"prediction_{HORIZON_OUTPUT[target]}")
    return out


FORECAST_COLUMNS = ["status", "current_zhvi", "prediction_3m", "prediction_6m",
                    "pct_change_3m", "pct_change_6m", "market_information", "additional_factors"]


def _shape(scored: DataFrame, lead: list[str]) -> DataFrame:
    return scored.select(
        *lead, "status", F.col("zhvi").alias("current_zhvi"), "prediction_3m", "prediction_6m",
        *snapshot_groups(),
    ).select(*lead, "status", "current_zhvi", "prediction_3m", "prediction_6m",
             forecast_change("prediction_3m").alias("pct_change_3m"),
             forecast_change("prediction_6m").alias("pct_change_6m"),
             "market_information", "additional_factors")


def forecast_all_zips(master: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """Both horizons for every ZIP from its newest master row."""
    newest = newest_per_zip(master, [c for c in MASTER_COLUMNS if c not in KEYS])
    return _shape(score_rows(newest, models), KEYS)


def forecast_requests(master: DataFrame, requests: DataFrame,
                      models: dict[str, PipelineModel]) -> DataFrame:
    """Resolve each request's period, score it, and report value, forecasts and signals.

    Unresolved requests keep status 'not_found' with nulls elsewhere.
    """
    resolved = resolve_period(master, requests)
    extra = [c for c in resolved.columns if c not in KEYS + ["status"]]
    found = resolved.where(F.col("status") == "ok").drop("status").join(master, KEYS)
    answered = _shape(score_rows(found, models), ["zipcode", *extra, "year", "month"])
    missing = resolved.where(F.col("status") != "ok")
    for c in FORECAST_COLUMNS[1:]:
        missing = missing.withColumn(c, F.lit(None).cast(answered.schema[c].dataType))
    return answered.unionByName(missing.select(*answered.columns))


def top_forecast_gainers(forecasts: DataFrame, n: int = 10) -> DataFrame:
    """ZIPs with the largest forecast six-month percent change."""
    ok = forecasts.where((F.col("status") == "ok") & F.col("pct_change_6m").isNotNull())
    return top_n(ok, [F.col("pct_change_6m").desc(), F.col("zipcode").asc()], n).select(
        "rank", "zipcode", "current_zhvi", "prediction_6m", "pct_change_6m")
