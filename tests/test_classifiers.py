import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col
from stridemill.models import files, fitting
from stridemill.models.forest import ForestModel
from stridemill.operators.sampling import label_counts
from stridemill.operators.windowing import filter_valid_windows
from stridemill.schemas import CHANNELS
from stridemill.settings import ForestSettings
from stridemill.sources.tables import read_table
from tests import brute_force
from tests.support import FAST_SETTINGS, collect_sorted_tuples, make_window_row


@pytest.fixture(scope="module")
def tiny_windows(spark, tiny_dir):
    windows = filter_valid_windows(read_table(spark, tiny_dir, "feature_windows"))
    return windows, label_counts(windows, (1, 6, 7))


def to_features_and_labels(pdf):
    return pdf[list(CHANNELS)].to_numpy(), pdf.label.to_numpy()


def check_split_and_join_windows(result, data_dir):
    """Assert that ``result`` is a stratified 70/30 split of the windows and join their features."""
    windows = brute_force.read_usable_windows(data_dir)
    pdf = result.toPandas().set_index("window_id").sort_index()
    assert pdf.label.equals(windows.label.sort_index())
    n_test = (pdf.subset == "test").sum()
    assert n_test == -(-3 * len(pdf) // 10)
    for _, group in pdf.groupby("label"):
        assert abs((group.subset == "test").sum() - len(group) * n_test / len(pdf)) <= 1
    return pdf.join(windows[list(CHANNELS)])


def accuracy(pdf, subset):
    return (pdf.prediction == pdf.label)[pdf.subset == subset].mean()


def test_extracted_trees_match_spark_ml_predictions(spark, tiny_windows):
    dataset = fitting.TrainingDataset(*tiny_windows)
    spark_forest = fitting.fit_spark_forest(dataset, ForestSettings(n_estimators=3))
    features_df = tiny_windows[0].withColumn(
        "features", array_to_vector(array(*CHANNELS))
    )
    for spark_tree, nodes in zip(
        spark_forest.trees, fitting.read_trees(spark, spark_forest), strict=True
    ):
        is_mismatch = ForestModel((0, 1, 2), [nodes]).prediction() != col("prediction")
        assert len(nodes) == spark_tree.numNodes > 10
        assert spark_tree.transform(features_df).where(is_mismatch).count() == 0


@pytest.mark.parametrize("name", ["random_forest", "svm"])
def test_fit_is_independent_of_partitioning_and_row_order(tiny_windows, name):
    windows, class_counts = tiny_windows
    serialized_models = set()
    for df in (windows, windows.repartition(7).sortWithinPartitions("back_x")):
        dataset = fitting.TrainingDataset(df, class_counts)
        serialized_models.add(
            files.to_json(fitting.fit(name, dataset, FAST_SETTINGS.models))
        )
    assert len(serialized_models) == 1
