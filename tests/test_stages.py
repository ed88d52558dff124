import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from stridemill.plans.training import publish, train
from stridemill.queries import saved_models
from stridemill.schemas import MODEL_NAMES
from stridemill.sources.tables import read_table
from tests.support import (
    FAST_SETTINGS,
    add_rows,
    at,
    collect_sorted_tuples,
    make_window_row,
)


def read_logged_entries(spark, out_dir, kind):
    entries_df = read_table(spark, f"{out_dir}/run_log", "run_entries").filter(
        col("kind") == kind
    )
    value_column = "value_double" if kind == "metric" else "value_string"
    return dict(collect_sorted_tuples(entries_df, "entry_key", value_column))


def fail(*args):
    raise RuntimeError("made to fail")


def test_published_models_get_higher_ids_and_later_timestamps(
    spark, easy_dir, tmp_path
):
    data_dir = shutil.copytree(easy_dir, tmp_path / "tables")
    constant_model_json = json.dumps({"classes": [1, 7], "trees": [[{"vote": 7}]]})
    future_timestamp = at(10**10)
    existing_rows = [
        (4, "random_forest", future_timestamp, constant_model_json),
        (9, "svm", at(0), None),
    ]
    add_rows(data_dir, "saved_models", existing_rows)
    capped_settings = FAST_SETTINGS.updated({"models.random_forest.max_train_rows": 30})
    published_df = saved_models.publish_trained_models(
        spark, str(data_dir), settings=capped_settings
    )
    assert collect_sorted_tuples(published_df.drop("saved_at")) == [
        (4, "random_forest", False, False, "1,7", 90, 1 / 3),
        (9, "svm", False, False, None, 90, None),
        *[
            (model_id, name, True, True, "1,7", 90, 1)
            for model_id, name in enumerate(MODEL_NAMES, start=10)
        ],
    ]
    assert published_df.filter(col("saved_at") > future_timestamp).count() == 3
    assert read_table(spark, str(data_dir), "saved_models").count() == 2
