"""Forecasts of the home value a year ahead, with their record for each ZIP."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipcast.functions.columns import period_index
from zipcast.models.forecast import forecast_change
from zipcast.models.forest import ForestSettings, ModelStore, fit_forest, predict
from zipcast.models.split import CUTOFF_YEAR, complete
from zipcast.operators.features import lead_rows
from zipcast.operators.market import newest_per_zip
from zipcast.schemas import KEYS, MODEL_FEATURES

TARGET = "target_zhvi_12m"


def year_ahead_rows(master: DataFrame, rows_ahead: int = 12) -> DataFrame:
    """Rows with all model features and a ``label``, the value 12 rows later, from ``label_month``."""
    dated = master.withColumn("period", period_index())
    return dated.select(
        *KEYS, *MODEL_FEATURES, "zhvi", lead_rows("zhvi", rows_ahead).alias("label"),
        lead_rows("period", rows_ahead).alias("label_month")).where(complete([*MODEL_FEATURES, "label"]))


def forecast_year_ahead(master: DataFrame, store: ModelStore, settings: ForestSettings = ForestSettings(),
                        cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """One forecast per ZIP from its newest row, and the mean errors of earlier ones.

    The forest is trained on values known before ``cutoff_year`` and saved; the rows
    from then on judge it, beside the forecast that nothing changes. If nothing was
    known before, there is no model, and predictions and its errors are null.
    """
    rows = year_ahead_rows(master)
    known = rows.where(F.col("label_month") < cutoff_year * 12)
    if not store.exists(TARGET) and not known.isEmpty():
        store.save(fit_forest(known, settings), TARGET)
    model = store.load(TARGET)

    def forecast(asked: DataFrame) -> DataFrame:
        return predict(model, asked) if model else asked.withColumn("prediction", F.lit(None).cast("double"))

    def error_of(prediction: str) -> F.Column:
        return F.avg(F.abs(F.col("label") - F.col(prediction)))

    record = forecast(rows.where(F.col("year") >= cutoff_year)).groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("n_test_rows"), error_of("prediction").alias("mae"), error_of("zhvi").alias("naive_mae"))
    newest = newest_per_zip(master, ["zhvi", *MODEL_FEATURES])
    status = F.when(complete(MODEL_FEATURES), "ok").otherwise("incomplete")
    return forecast(newest).select(
        *KEYS, status.alias("status"), F.col("zhvi").alias("current_zhvi"), F.col("prediction").alias("prediction_12m"),
    ).withColumn("pct_change_12m", forecast_change("prediction_12m")).join(record, "zipcode", "left").fillna(
        0, ["n_test_rows"])
