"""Random-forest forecasts of the home value, one model per horizon.

A model is a ``PipelineModel`` with one stage, a ``ForestModel``, which knows its features
by name. Its trees are grown by ``trees``, from histograms while a node has many rows and
in one task from there on, so training data never passes through the driver. The nodes are
a stored table; ``scoring`` puts rows through them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipcast.models.scoring import Trees, mean_prediction
from zipcast.models.split import complete
from zipcast.models.trees import (
    BORDER_ROWS, NODE, Growth, borders_of, features_to_draw, grow_trees, numbered,
)
from zipcast.plans.storage import is_committed, list_dirs, modified_at, new_attempt
from zipcast.schemas import KEYS, MODEL_FEATURES
from zipcast.session import work_dir

DEPTH_LIMIT = 30  # deepest tree; stands in for "unlimited"


@dataclass(frozen=True)
class ForestSettings:
    """Forest settings.

    Each tree's rows are drawn per partition. Their number is a setting, so a forest
    depends on its rows, settings and seed only, not on the machine. Raise
    ``partitions`` with the size of the training data. ``task_rows`` is the most
    rows of a node that one task takes on, with about 100 bytes for each."""

    num_trees: int = 500
    max_depth: int | None = 12
    min_rows_leaf: int = 5
    min_rows_split: int | None = None
    features_per_split: str = "all"
    seed: int = 42
    max_bins: int = 64
    partitions: int = 8
    task_rows: int = 200_000

    def split_minimum(self) -> int | None:
        """``min_rows_split``, if it forbids any split that the leaf minimum allows."""
        binding = self.min_rows_split and self.min_rows_split > 2 * self.min_rows_leaf
        return self.min_rows_split if binding else None

    def depth(self) -> int:
        return DEPTH_LIMIT if self.max_depth is None else self.max_depth


NODE_DATA = ("struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, "
             "gain: double, leftChild: int, rightChild: int, split: struct<featureIndex: int, threshold: double>>")


class ForestModel(Model, HasInputCols, MLWritable, MLReadable):
    """A fitted forest: its features by name, and the folder where its nodes are stored.

    The nodes are collected and broadcast once, when rows are first scored. No more than
    2 ** (depth + 1) a tree, they do not grow with the rows once trees are full.
    """

    def __init__(self, features: list[str] | None = None, folder: str | None = None):
        super().__init__()
        self.folder = folder
        self._trees = None
        if features:
            self._set(inputCols=list(features))

    @property
    def nodes(self) -> DataFrame:
        return SparkSession.active().read.schema(f"treeID int, nodeData {NODE_DATA}").parquet(self.folder)

    @property
    def trees(self):
        """The broadcast arrays of all trees. A plain property, as Spark reads all other
        attributes of a model when it is saved or loaded."""
        if self._trees is None:
            self._trees = SparkSession.active().sparkContext.broadcast(Trees.of(self.nodes))
        return self._trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", mean_prediction(self.trees, self.getInputCols()))

    def importances(self) -> list[float]:
        """Each feature's share of the fall in squared error, as a mean over the trees that split."""
        node, features = F.col("nodeData"), self.getInputCols()
        falls = self.nodes.where("nodeData.leftChild >= 0").groupBy("treeID", node["split"]["featureIndex"].alias("feature")) \
            .agg(F.sum(node["gain"] * node["rawCount"]).alias("fall")).toPandas().sort_values(["treeID", "feature"])
        shares = falls["fall"] / falls.groupby("treeID")["fall"].transform("sum")
        found = shares.groupby(falls["feature"]).sum().reindex(range(len(features)), fill_value=0.0)
        return (found / (found.sum() or 1.0)).tolist()

    def write(self) -> ForestWriter:
        return ForestWriter(self)

    @classmethod
    def read(cls) -> ForestReader:
        return ForestReader()


class ForestWriter(MLWriter):
    """Saves the features as metadata and the nodes as a table."""

    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.nodes.write.parquet(f"{path}/data")


class ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = ForestModel(folder=f"{path}/data")
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def training_frame(rows: DataFrame, settings: ForestSettings,
                   features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Training rows in a fixed layout: dealt by ZIP and sorted, so the same input and
    settings give the same forest."""
    return rows.select(*KEYS, *features, "label") \
        .repartition(settings.partitions, "zipcode").sortWithinPartitions(*KEYS)


def fit_laid_out(frame: DataFrame, settings: ForestSettings,
                 features: list[str] = MODEL_FEATURES) -> PipelineModel:
    """Fit one forest on a training frame; many fits can share a cached one."""
    n_rows = frame.count()
    if not n_rows:
        raise ValueError("no rows to train on")
    # A choice by hash is the same in a repeated run.
    some = frame.select(*features, "label").orderBy(F.xxhash64(*features, "label")).limit(BORDER_ROWS).toPandas()
    growth = Growth(
        trees=settings.num_trees, depth=settings.depth(), leaf_rows=settings.min_rows_leaf,
        split_rows=max(settings.min_rows_split or 2, 2 * settings.min_rows_leaf),
        features_per_split=features_to_draw(settings.features_per_split, len(features)), seed=settings.seed,
        borders=[borders_of(some[c].to_numpy(float), settings.max_bins) for c in features],
        center=float(some["label"].mean()))
    nodes, in_parts = grow_trees(frame, features, growth, n_rows, settings.task_rows)
    return PipelineModel([forest_of(nodes, features, in_parts)])


def forest_of(nodes: DataFrame, features: list[str], in_parts: bool) -> ForestModel:
    """The model with these nodes, which are stored under the session's work folder."""
    spark = nodes.sparkSession
    raw, folder = (new_attempt(f"{work_dir(spark)}/forests") for _ in range(2))
    if in_parts:  # stored first, as numbering reads them twice
        nodes.write.parquet(raw)
        nodes = numbered(spark.read.schema(NODE).parquet(raw))
    is_split, size = F.col("left") >= 0, F.col("rows")
    mean = F.col("total") / size
    node = F.struct(
        "id", "prediction", F.greatest(F.col("squares") / size - mean * mean, F.lit(0.0)),
        F.array(size.cast("double"), "total", "squares"), size, "gain", "left",
        F.when(is_split, F.col("left") + 1).otherwise(-1), F.struct("feature", F.when(is_split, F.col("threshold"))))
    nodes.select(
        F.col("tree").alias("treeID"), node.cast(NODE_DATA).alias("nodeData")).write.parquet(folder)
    return ForestModel(features, folder)


def fit_forest(rows: DataFrame, settings: ForestSettings,
               features: list[str] = MODEL_FEATURES) -> PipelineModel:
    """Fit one forest on rows holding ``features`` and a ``label`` column."""
    frame = training_frame(rows, settings, features).cache()
    try:
        return fit_laid_out(frame, settings, features)
    finally:
        frame.unpersist()


def model_features(model: PipelineModel) -> list[str]:
    """Feature names of a fitted model, in training order."""
    return list(model.stages[0].getInputCols())


def predict(model: PipelineModel, rows: DataFrame, output: str = "prediction") -> DataFrame:
    """Score rows by feature name; rows with a null feature get a null prediction."""
    feats = model_features(model)
    scored = model.transform(rows.drop("prediction"))
    return scored.withColumn(output, F.when(complete(feats), F.col("prediction"))) \
        .drop(*(["prediction"] if output != "prediction" else []))


def rmse(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    err = F.col(label) - F.col(prediction)
    return float(scored.agg(F.sqrt(F.avg(err * err))).first()[0])


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Impurity importance per feature, summing to 1."""
    return list(zip(model_features(model), model.stages[-1].importances()))


class ModelStore:
    """Saved models, one folder per name under a root folder.

    Every save goes to a new attempt folder and is marked complete only after
    the whole pipeline is written; loading takes the latest complete save,
    so nothing is ever overwritten. Loaded models are kept for the life of
    the Spark application, so jobs that score with the same model load it
    once.
    """

    _loaded: dict[tuple[str, str], PipelineModel] = {}
    DONE = "_complete"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, model: PipelineModel, name: str) -> str:
        path = new_attempt(self.folder(name))
        model.save(path)
        self.spark.range(1).write.parquet(f"{path}/{self.DONE}")
        return path

    def latest(self, name: str) -> str | None:
        """The newest complete save of ``name``, or None."""
        done = []
        for child in list_dirs(self.spark, self.folder(name)):
            path = f"{self.folder(name)}/{child}"
            if child.startswith("attempt=") and is_committed(self.spark, f"{path}/{self.DONE}"):
                done.append((modified_at(self.spark, f"{path}/{self.DONE}/_SUCCESS"), path))
        return max(done)[1] if done else None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def load(self, name: str) -> PipelineModel | None:
        """The latest saved model, or None when there is none."""
        path = self.latest(name)
        if path is None:
            return None
        key = (self.spark.sparkContext.applicationId, path)
        if key not in self._loaded:
            self._loaded[key] = PipelineModel.load(path)
        return self._loaded[key]
