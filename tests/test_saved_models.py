import json
from collections import Counter
from pathlib import Path

import pytest

from stridemill.errors import InvalidInputError, NoModelError
from stridemill.models import catalog, files
from stridemill.queries import runs, saved_models, streams, streams_sql, windows_sql
from stridemill.schemas import CHANNELS
from tests import brute_force
from tests.support import (
    add_rows,
    at,
    reading,
    run_sql,
    collect_sorted_tuples,
    make_window_row,
)

ZERO_WEIGHTS = [0, 0, 0, 0, 0, 0]
STUMP = [
    {"feature": 2, "threshold": 0.5, "left": 2, "right": 1},
    {"vote": 7},
    {"vote": 6},
]
FOREST = {"classes": [1, 6, 7], "trees": [STUMP, [{"vote": 7}]], "note": "ignored"}
LINEAR = {"classes": [1, 6, 7], "weights": [ZERO_WEIGHTS] * 3, "intercepts": [0, 1, 1]}


def make_model_rows(*models):
    return [
        (i, name, at(i), json.dumps(model)) for i, (name, model) in enumerate(models)
    ]


def read_loadable_models(data_dir):
    """A table's sound models, oldest first, as (id, name, content)."""
    query = "FROM saved_models WHERE json_valid(model_json) ORDER BY saved_at, model_id"
    rows = run_sql(data_dir, query).to_pylist()
    return [
        (row["model_id"], row["model_name"], json.loads(row["model_json"]))
        for row in rows
    ]


def current(data_dir):
    return list(
        {
            name: (model_id, name, model)
            for model_id, name, model in read_loadable_models(data_dir)
        }.values()
    )


def compute_expected_predictions(data_dir, windows_query, models):
    """Yield each model's prediction for every query row whose six channels are all finite."""
    for row in run_sql(
        data_dir, f"FROM ({windows_query}) WHERE {windows_sql.ALL_FINITE}"
    ).to_pylist():
        for model_id, name, model in models:
            channels = [row[channel] for channel in CHANNELS]
            yield row, name, model_id, brute_force.predict(name, model, channels)


# Synthetic model files, each invalid in one way.
@pytest.mark.parametrize(
    "name, content",
    [
        ("Random_Forest", FOREST),
        ("random_forest", [FOREST]),
        ("random_forest", LINEAR),
        ("random_forest", {**FOREST, "classes": [7], "trees": [[{"vote": 7}]]}),
        ("random_forest", {**FOREST, "classes": [1, 7, 6]}),
        ("random_forest", {**FOREST, "classes": [6, 7, 7]}),
        ("random_forest", {**FOREST, "classes": [1.5, 6, 7]}),
        ("random_forest", {**FOREST, "classes": [True, 6, 7]}),
        ("random_forest", {**FOREST, "trees": []}),
        ("random_forest", {**FOREST, "trees": [[]]}),
        ("random_forest", {**FOREST, "trees": [[{"vote": 8}]]}),
        ("random_forest", {**FOREST, "trees": [STUMP[:2]]}),
        ("random_forest", {**FOREST, "trees": [[{**STUMP[0], "left": 0}, *STUMP[1:]]]}),
        (
            "random_forest",
            {**FOREST, "trees": [[{**STUMP[0], "feature": 6}, *STUMP[1:]]]},
        ),
        (
            "random_forest",
            {**FOREST, "trees": [[{**STUMP[0], "threshold": "1"}, *STUMP[1:]]]},
        ),
        (
            "logistic_regression",
            {**LINEAR, "weights": [ZERO_WEIGHTS, ZERO_WEIGHTS, ZERO_WEIGHTS[1:]]},
        ),
        ("logistic_regression", {**LINEAR, "intercepts": [0, 1, None]}),
        ("logistic_regression", {**LINEAR, "intercepts": [0, 1, float("nan")]}),
        ("svm", {**LINEAR, "classes": [1, 6]}),
    ],
)
def test_from_json_rejects_malformed_model(name, content):
    with pytest.raises(InvalidInputError):
        files.from_json(name, json.dumps(content))


@pytest.mark.parametrize(
    "name, content",
    [
        ("random_forest", {"classes": [1, 6, 7], "trees": [STUMP]}),
        ("logistic_regression", LINEAR),
        ("svm", {**LINEAR, "calibration": LINEAR}),
    ],
)
def test_model_json_round_trip(name, content):
    assert (
        json.loads(files.to_json(files.from_json(name, json.dumps(content)))) == content
    )


def test_load_report_flags_latest_loadable_model(spark, tmp_path):
    rows = [
        (1, "random_forest", at(5), json.dumps(FOREST)),
        (2, "random_forest", at(9), json.dumps(FOREST)[:-9]),
        (3, "svm", at(5), json.dumps(LINEAR)),
        (4, "svm", at(5), json.dumps(LINEAR)),
        (5, "svm", at(1), json.dumps(LINEAR)),
        (6, "logistic_regression", at(1), None),
        (7, "SVM", at(1), json.dumps(LINEAR)),
    ]
    report_df = saved_models.model_load_report(
        spark, add_rows(tmp_path, "saved_models", rows)
    )
    assert collect_sorted_tuples(report_df.drop("model_name")) == [
        (1, "loaded", "1,6,7", 2, 4, True),
        (2, "broken", None, None, None, False),
        (3, "loaded", "1,6,7", None, None, False),
        (4, "loaded", "1,6,7", None, None, True),
        (5, "loaded", "1,6,7", None, None, False),
        (6, "missing", None, None, None, False),
        (7, "broken", None, None, None, False),
    ]


def test_prediction_ties_resolve_to_smallest_class(spark, tmp_path):
    three_way_tie_svm = {**LINEAR, "intercepts": [1, 0, 1]}
    models = (
        ("random_forest", FOREST),
        ("logistic_regression", LINEAR),
        ("svm", three_way_tie_svm),
    )
    add_rows(tmp_path, "saved_models", make_model_rows(*models))
    rows = [(1, 501, *[0.5] * 6, None), (2, 501, *[0.5] * 5, None, 1)]
    scored_df = saved_models.score_saved_models(
        spark, add_rows(tmp_path, "feature_windows", rows)
    )
    predictions = collect_sorted_tuples(
        scored_df, "model_id", "window_id", "prediction"
    )
    assert predictions == [(0, 1, 6), (1, 1, 6), (2, 1, 1)]


def test_batch_scoring_matches_brute_force(spark, each_dir):
    predictions = compute_expected_predictions(
        each_dir, "FROM feature_windows", current(each_dir)
    )
    expected = [
        (name, row["window_id"], model_id, row["label"], prediction)
        for row, name, model_id, prediction in predictions
    ]
    assert collect_sorted_tuples(
        saved_models.score_saved_models(spark, each_dir)
    ) == sorted(expected)


def test_classify_readings_matches_brute_force(spark, each_dir):
    forests = [model for model in current(each_dir) if model[1] == "random_forest"]
    predictions = {
        (row["subject_id"], row["window_no"]): prediction
        for row, _, _, prediction in compute_expected_predictions(
            each_dir, windows_sql.SUBJECT_WINDOWS, forests
        )
    }
    expected = []
    for row in run_sql(each_dir, windows_sql.SUBJECT_WINDOWS).to_pylist():
        key = row["subject_id"], row["window_no"]
        expected.append(
            (
                *key,
                row["first_seq_no"],
                forests[0][0],
                row["label"],
                predictions.get(key),
            )
        )
    assert len(predictions) < len(expected)
    assert collect_sorted_tuples(
        saved_models.classify_readings(spark, each_dir)
    ) == sorted(expected)


def test_streaming_predictions_match_brute_force(spark, each_dir):
    predictions = compute_expected_predictions(
        each_dir, streams_sql.COMPLETE_BLOCKS, current(each_dir)
    )
    expected = [
        (row["subject_id"], row["block_no"], *prediction_fields)
        for row, *prediction_fields in predictions
    ]
    assert collect_sorted_tuples(
        streams.stream_classify_readings(spark, each_dir)
    ) == sorted(expected)


@pytest.mark.parametrize("models_per_load", [32, 4])
def test_evaluation_matches_brute_force(
    spark, tiny_dir, out_dir, monkeypatch, models_per_load
):
    monkeypatch.setattr(catalog, "MAX_MODELS_PER_LOAD", models_per_load)
    result = saved_models.evaluate_saved_models(spark, tiny_dir, out_dir).collect()
    windows_query = "FROM feature_windows WHERE label IN (1, 6, 7)"
    accuracies = {}
    for model_id, name, model in read_loadable_models(tiny_dir):
        predictions = compute_expected_predictions(
            tiny_dir, windows_query, [(model_id, name, model)]
        )
        counts = Counter(
            (row["label"], prediction) for row, _, _, prediction in predictions
        )
        class_totals = Counter(label for pair in counts.elements() for label in pair)
        macro_f1 = sum(
            2 * counts[label, label] / n for label, n in class_totals.items()
        ) / len(class_totals)
        accuracy = sum(counts[label, label] for label in class_totals) / counts.total()
        accuracies[f"{name}_{model_id}"] = accuracy
        model_rows = [row for row in result if row.model_id == model_id]
        confusion_matrix = {
            (actual, predicted): counts[actual, predicted]
            for actual in model["classes"]
            for predicted in model["classes"]
        }
        assert {
            (row.label, row.prediction): row.n for row in model_rows
        } == confusion_matrix
        for row in model_rows:
            assert (row.accuracy, row.macro_f1) == pytest.approx((accuracy, macro_f1))

    best_models = {f"{row.model_name}_{row.model_id}" for row in result if row.is_best}
    assert best_models == {max(accuracies, key=accuracies.get)}
    saved_results = json.loads(Path(out_dir, "evaluation_results.json").read_text())
    assert {
        name: metrics["accuracy"] for name, metrics in saved_results.items()
    } == accuracies
    overview_df = runs.run_overview(spark, f"{out_dir}/run_log")
    assert collect_sorted_tuples(overview_df, "run_name", "n_metrics") == [
        ("model_evaluation", len(accuracies) + 1)
    ]


def test_no_predictions_without_loadable_model(spark, tmp_path, caplog):
    add_rows(tmp_path, "saved_models", make_model_rows(("random_forest", LINEAR)))
    add_rows(tmp_path, "sensor_readings", [reading(1, seq_no) for seq_no in range(20)])
    data_dir = add_rows(tmp_path, "feature_windows", [make_window_row(1, 6)])
    assert saved_models.score_saved_models(spark, data_dir).count() == 0
    assert saved_models.classify_readings(spark, data_dir).count() == 0
    assert streams.stream_classify_readings(spark, data_dir).count() == 0
    assert "skipping model 0 (random_forest)" in caplog.text
    with pytest.raises(NoModelError):
        saved_models.evaluate_saved_models(spark, data_dir)


def test_evaluation_is_empty_without_usable_windows(spark, tmp_path):
    add_rows(tmp_path, "saved_models", make_model_rows(("svm", LINEAR)))
    data_dir = add_rows(tmp_path, "feature_windows", [make_window_row(1, 8)])
    assert saved_models.evaluate_saved_models(spark, data_dir).count() == 0


def test_logs_every_skipped_model(spark, tmp_path, caplog):
    model_rows = make_model_rows(("svm", {}), ("perceptron", LINEAR), ("svm", LINEAR))
    add_rows(tmp_path, "feature_windows", [make_window_row(1, 1)])
    scored_df = saved_models.score_saved_models(
        spark, add_rows(tmp_path, "saved_models", model_rows)
    )
    assert collect_sorted_tuples(scored_df, "model_id") == [(2,)]
    assert "model 0 (svm)" in caplog.text and "model 1 (perceptron)" in caplog.text


def test_empty_evaluation_overwrites_previous_results(spark, tmp_path, out_dir):
    for label, expected_names in (6, ["svm_0"]), (12, []):
        data_dir = add_rows(
            tmp_path / str(label), "feature_windows", [make_window_row(1, label)]
        )
        add_rows(data_dir, "saved_models", make_model_rows(("svm", LINEAR)))
        saved_models.evaluate_saved_models(spark, data_dir, out_dir)
        assert (
            list(json.loads(Path(out_dir, "evaluation_results.json").read_text()))
            == expected_names
        )
        assert spark.read.parquet(f"{out_dir}/model_comparison.parquet").count() == len(
            expected_names
        )
