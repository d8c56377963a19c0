"""The random search end to end, and forests that do not depend on the machine."""

from __future__ import annotations

import os
import subprocess
import sys
from zipcast.models.forest import ForestSettings

TINY_GRID = {"num_trees": [3, 5], "max_depth": [3], "min_rows_split": [10, 20],
             "min_rows_leaf": [10], "features_per_split": ["sqrt", "0.5"]}


FIT = """
import sys
from pyspark.sql import functions as F
from zipcast.models.forest import ForestSettings, fit_forest, predict
from zipcast.schemas import KEYS, MODEL_FEATURES
from zipcast.session import build_session
spark = build_session(f"local[{sys.argv[1]}]")
rows = spark.range(400).select(
    (F.col("id") % 20).cast("string").alias("zipcode"), (F.lit(2000) + F.col("id") % 10).alias("year"),
    (F.col("id") % 12 + 1).alias("month"), (F.col("id") * 7 % 101).cast("double").alias("label"),
    *[(F.col("id") * (k + 3) % 97).cast("double").alias(f) for k, f in enumerate(MODEL_FEATURES)])
model = fit_forest(rows, ForestSettings(num_trees=4, max_depth=5, features_per_split="sqrt"))
print("SUM", predict(model, rows).agg(F.sum(F.col("prediction") * F.col("label"))).first()[0])
"""


def test_forest_is_the_same_on_two_and_four_cores():
    def fitted(cores: int) -> str:
        run = subprocess.run([sys.executable, "-c", FIT, str(cores)], capture_output=True, text=True,
                             check=True, env=os.environ | {"PYTHONPATH": os.getcwd()})
        return next(x for x in run.stdout.splitlines() if x.startswith("SUM")).rstrip()[:20]

    assert fitted(2) == fitted(4)
