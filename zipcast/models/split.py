"""Model inputs: feature selection, the time split and expanding time folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipcast.functions.columns import period_index
from zipcast.schemas import (
    KEYS,
    LEVEL_TARGETS,
    MODEL_FEATURES,
    SCORING_FEATURES,
    TARGET_ROWS_AHEAD,
)

CUTOFF_YEAR = 2023


def complete(columns: list[str]):
    """True when every column is non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def select_features(master: DataFrame) -> DataFrame:
    """Rows with all 23 scoring features non-null, keys carried alongside."""
    return master.where(complete(SCORING_FEATURES)).select(*KEYS, *SCORING_FEATURES)


def model_rows(master: DataFrame, target: str, cutoff_year: int = CUTOFF_YEAR,
               features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Rows with the target and all features, as keys, features, label and split.

    ``split`` is 'train' before ``cutoff_year`` and 'test' from it on.
    """
    return master.where(complete([target, *features])).select(
        *KEYS, *features, "zhvi",
        F.col(target).alias("label"),
        F.when(F.col("year") < cutoff_year, "train").otherwise("test").alias("split"),
    )


def time_split(master: DataFrame, targets: list[str] = LEVEL_TARGETS,
               cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """One row per (target, kept master row): keys, label and split."""
    parts = [model_rows(master, t, cutoff_year).select(
        F.lit(t).alias("target"), *KEYS, "label", "split") for t in targets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def leak_free_training_set(master: DataFrame, cutoff: tuple[int, int] = (CUTOFF_YEAR, 1)
                           ) -> DataFrame:
    """Model inputs whose lags and labels count calendar months, with leaks set apart.

    Per level target and master row: the value exactly 1, 3 and 6 months earlier, and
    as ``label`` the value 3 or 6 months later; rows lacking one of them or another
    feature are left out. ``split`` is 'test' from the ``cutoff`` month on, 'train'
    when the label's month is before it too, and 'purged' in between: such a row
    would teach a model values of the test period.
    """
    by_month = Window.partitionBy("zipcode").orderBy("period")

    def value_at(offset: int) -> Column:
        return F.first("zhvi").over(by_month.rangeBetween(offset, offset))

    lags = {f"zhvi_lag{k}m": value_at(-k) for k in (1, 3, 6)}
    labels = F.array(*[F.struct(F.lit(t).alias("target"), F.lit(h).alias("ahead"),
                                value_at(h).alias("label"))
                       for t, h in TARGET_ROWS_AHEAD.items()])
    first_test = cutoff[0] * 12 + cutoff[1] - 1
    split = F.when(F.col("period") >= first_test, "test").when(
        F.col("period") + F.col("ahead") < first_test, "train").otherwise("purged")
    rows = master.withColumn("period", period_index()).select(
        *KEYS, "period", *[lags.get(c, F.col(c)).alias(c) for c in MODEL_FEATURES],
        labels.alias("labels"))
    return rows.select("*", F.inline("labels")).where(complete([*MODEL_FEATURES, "label"])).select(
        "target", *KEYS, *MODEL_FEATURES, "label", split.alias("split"))


def preview_training_rows(master: DataFrame, target: str = "target_zhvi_6m", n: int = 5,
                          cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """The first ``n`` training rows in (zipcode, year, month) order."""
    rows = model_rows(master, target, cutoff_year).where(F.col("split") == "train")
    return rows.orderBy(*KEYS).limit(n).select(*KEYS, *MODEL_FEATURES)


def expanding_folds(train_rows: DataFrame, k: int = 3) -> DataFrame:
    """Expanding-window folds over the distinct months of the training rows.

    Months are numbered 1..n in time order; with b = n // (k + 1), fold i tests
    months n - (k + 1 - i) b + 1 .. n - (k - i) b and trains on all months
    before them. All ZIPs of a month share its role, so no fold trains on a
    month at or after its test months. The month list is bounded by the
    calendar, so numbering it in one ordered window is cheap.
    """
    months = train_rows.select("year", "month").distinct()
    numbered = months.select(
        "year", "month",
        F.row_number().over(Window.orderBy(period_index())).alias("unit"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n"),
    )
    b = F.floor(F.col("n") / F.lit(k + 1))
    folds = numbered.select("*", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold"))
    test_lo = F.col("n") - (F.lit(k + 1) - F.col("fold")) * b + 1
    test_hi = F.col("n") - (F.lit(k) - F.col("fold")) * b
    role = (F.when((F.col("unit") >= test_lo) & (F.col("unit") <= test_hi), "test")
            .when(F.col("unit") < test_lo, "train"))
    return folds.select(F.col("fold").cast("int"), F.col("year").cast("int"),
                        F.col("month").cast("int"), role.alias("role"), "unit") \
        .where(F.col("role").isNotNull())
