"""Train classifiers on unscaled channels. Random forest and logistic regression use Spark ML."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace
from itertools import chain, combinations

import numpy as np
from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array

from stridemill.errors import InvalidInputError, MissingInputError
from stridemill.models import forest
from stridemill.models.files import Model
from stridemill.models.forest import ForestModel
from stridemill.models.linear import LogisticModel, SvmModel
from stridemill.models.separators import fit_separators
from stridemill.operators.sampling import (
    StratifiedSample,
    sample_by_label,
    lookup_by_label,
    proportional_quotas,
)
from stridemill.schemas import CHANNELS
from stridemill.session import Result, run_concurrently
from stridemill.settings import (
    ForestSettings,
    LogisticSettings,
    ModelSettings,
    SvmSettings,
)
from stridemill.sources.workspace import cached, checkpoint, new_scratch_folder

# Each training iteration is a Spark job that collects partial aggregates from every partition, so
# small datasets use few partitions. Linear models do far less work per row and use even fewer.
_ROWS_PER_PARTITION = 1_000_000
_MIN_ROWS_PER_PARTITION = 25_000
_SMALL_FOREST_PARTITIONS = 8
_SMALL_LINEAR_PARTITIONS = 4

# Each task emits partial aggregates for every node being split, so adding partitions only
# multiplies that work. Training groups of trees concurrently divides it instead.
_TREES_PER_GROUP = 20

_LOGISTIC_TOLERANCE = 1e-5


class TrainingDataset:
    """Usable windows, checkpointed to truncate lineage before iterative training.

    ``label_counts`` holds the row count per label. Spark ML seeds its bootstrap per partition, so
    partitioning and sort order depend only on the window IDs and the row count. The same rows
    therefore produce the same model regardless of storage layout or cluster size.
    """

    def __init__(self, windows: DataFrame, label_counts: Mapping[int, int]):
        self.sizes = {
            label: label_counts[label]
            for label in sorted(label_counts)
            if label_counts[label]
        }
        self.classes = tuple(self.sizes)
        self.n_rows = sum(self.sizes.values())
        if not self.n_rows:
            raise MissingInputError("there are no usable windows to train on")
        self._windows = windows
        self.rows = checkpoint(
            windows.repartition(self._partitions(_SMALL_FOREST_PARTITIONS), "window_id")
            .sortWithinPartitions("window_id")
            .select(*CHANNELS, "label")
        )

    @classmethod
    def drawn(cls, windows: DataFrame, split: StratifiedSample) -> TrainingDataset:
        """Build a dataset from the training rows of a split."""
        return cls(windows.filter(split.is_chosen()), split.quotas)

    def at_most(self, max_rows: int, seed: int) -> TrainingDataset:
        """Return a stratified sample of ``max_rows`` rows, or this dataset if within the limit."""
        if self.n_rows <= max_rows:
            return self
        quotas = proportional_quotas(self.sizes, max_rows)
        sample = sample_by_label(
            self._windows, self.classes, lambda _: quotas, f"fit:{seed}"
        )
        return TrainingDataset.drawn(self._windows, sample)

    def for_linear_fit(self) -> DataFrame:
        """Coalesce the rows to the partition count used for linear models."""
        return self.rows.coalesce(self._partitions(_SMALL_LINEAR_PARTITIONS))

    def class_index(self) -> Column:
        """Map each row's label to the zero-based class index that Spark ML expects."""
        return lookup_by_label(
            {label: index for index, label in enumerate(self.classes)}
        )

    def _partitions(self, small_data_cap: int) -> int:
        min_partitions = min(
            small_data_cap, math.ceil(self.n_rows / _MIN_ROWS_PER_PARTITION)
        )
        return max(min_partitions, math.ceil(self.n_rows / _ROWS_PER_PARTITION))


def _to_labelled_features(
    df: DataFrame, target: Column, features: list[Column] | None = None
) -> DataFrame:
    vector = array_to_vector(array(*(features or CHANNELS)))
    return df.select(vector.alias("features"), target.cast("double").alias("label"))


def fit(model_name: str, data: TrainingDataset, settings: ModelSettings) -> Model:
    """Fit the named classifier with its model-specific settings."""
    fitters = {
        "random_forest": fit_forest,
        "logistic_regression": fit_logistic,
        "svm": fit_svm,
    }
    return fitters[model_name](data, getattr(settings, model_name))


def fit_forest(data: TrainingDataset, settings: ForestSettings) -> ForestModel:
    """Fit a random forest on at most ``max_train_rows`` rows."""
    data = data.at_most(settings.max_train_rows, settings.random_state)
    spark = data.rows.sparkSession
    tree_groups = _fit_tree_groups(
        data, settings, lambda model: list(read_trees(spark, model))
    )
    return ForestModel(data.classes, list(chain.from_iterable(tree_groups)))


def channel_importances(
    data: TrainingDataset, settings: ForestSettings
) -> dict[str, float]:
    """Fit a forest and return each channel's Gini feature importance, averaged over the trees."""

    def sum_importances(model: RandomForestClassificationModel) -> np.ndarray:
        return model.featureImportances.toArray() * model.getNumTrees

    data = data.at_most(settings.max_train_rows, settings.random_state)
    importances = (
        sum(_fit_tree_groups(data, settings, sum_importances)) / settings.n_estimators
    )
    return dict(zip(CHANNELS, importances.tolist(), strict=True))


def _fit_tree_groups(
    data: TrainingDataset,
    settings: ForestSettings,
    extract: Callable[[RandomForestClassificationModel], Result],
) -> list[Result]:
    """Fit separately seeded groups of trees concurrently and apply ``extract`` to each model."""
    if settings.n_estimators < 1:
        raise InvalidInputError("a forest needs at least one tree")
    rng = random.Random(settings.random_state)
    groups = [
        replace(
            settings,
            n_estimators=min(n_remaining, _TREES_PER_GROUP),
            random_state=rng.getrandbits(31),
        )
        for n_remaining in range(settings.n_estimators, 0, -_TREES_PER_GROUP)
    ]
    spark = data.rows.sparkSession
    return run_concurrently(
        spark, lambda group: extract(fit_spark_forest(data, group)), groups
    )


def fit_spark_forest(
    data: TrainingDataset, settings: ForestSettings
) -> RandomForestClassificationModel:
    """Fit a Spark ML random forest, which predicts class indices rather than label codes.

    Caching node IDs avoids sending the partially built trees to every task at every level.
    """
    return RandomForestClassifier(
        numTrees=settings.n_estimators,
        seed=settings.random_state,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy=str(math.isqrt(len(CHANNELS))),
        impurity="gini",
        cacheNodeIds=True,
    ).fit(_to_labelled_features(data.rows, data.class_index()))


def read_trees(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Iterator[np.ndarray]:
    """Save a Spark ML forest and yield one node array per tree from the saved node table.

    The table numbers each tree's nodes from the root down, so children follow their parents.
    """
    scratch_dir = new_scratch_folder(spark)
    try:
        model.write().session(spark).save(scratch_dir.path)
        nodes = (
            spark.read.parquet(f"{scratch_dir.path}/data")
            .selectExpr("treeID AS tree_no", "nodeData.*")
            .selectExpr(
                "tree_no",
                "id",
                "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
                f"if(leftChild < 0, {forest.LEAF}, split.featureIndex) AS feature",
                "greatest(leftChild, 0) AS left",
                "greatest(rightChild, 0) AS right",
                "int(prediction) AS vote",
            )
            .toArrow()
            .sort_by([("tree_no", "ascending"), ("id", "ascending")])
        )
    finally:
        scratch_dir.remove()
    _, starts, sizes = np.unique(
        nodes["tree_no"], return_index=True, return_counts=True
    )
    for start, size in zip(starts, sizes, strict=True):
        tree = np.empty(size, forest.NODE)
        for name in forest.NODE.names:
            tree[name] = nodes[name].slice(start, size)
        yield tree


def fit_logistic(data: TrainingDataset, settings: LogisticSettings) -> LogisticModel:
    """Fit a multinomial logistic regression. The intercepts are not regularized and sum to 0."""
    return LogisticModel(data.classes, *_fit_softmax(data, settings))


def _fit_softmax(
    data: TrainingDataset,
    settings: LogisticSettings,
    features: list[Column] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a softmax regression and return its weights and zero-mean intercepts.

    Spark ML averages the loss instead of summing it, so the penalty is divided by the row count.
    """
    if len(data.classes) == 1:
        return np.zeros((1, len(CHANNELS if features is None else features))), np.zeros(
            1
        )
    model = LogisticRegression(
        family="multinomial",
        regParam=1 / (settings.c * data.n_rows),
        standardization=False,
        maxIter=settings.max_iter,
        tol=_LOGISTIC_TOLERANCE,
    ).fit(_to_labelled_features(data.for_linear_fit(), data.class_index(), features))
    intercepts = model.interceptVector.toArray()
    return model.coefficientMatrix.toArray(), intercepts - intercepts.mean()


def fit_svm(data: TrainingDataset, settings: SvmSettings) -> SvmModel:
    """Fit a one-vs-one SVM: one hinge-loss hyperplane per class pair, using that pair's rows."""
    pairs = list(combinations(data.classes, 2))
    with cached(data.for_linear_fit()) as train_df:
        hyperplanes = fit_separators(train_df, pairs, settings.c, settings.max_iter)
    model = SvmModel(data.classes, hyperplanes[:, :-1], hyperplanes[:, -1])
    return _calibrate_svm(model, data) if settings.probability else model


def _calibrate_svm(model: SvmModel, data: TrainingDataset) -> SvmModel:
    """Apply multiclass Platt scaling by fitting a softmax regression on the pairwise scores.

    The scores are linear in the channels, so both steps compose into a single set of weights.
    """
    weights, intercepts = _fit_softmax(data, LogisticSettings(), model.scores())
    coefficients = weights @ model.weights, weights @ model.intercepts + intercepts
    return replace(model, calibration=LogisticModel(model.classes, *coefficients))
