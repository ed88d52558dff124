import shutil
from pathlib import Path

import pytest

from stridemill.cli import main
from stridemill.plans import training
from tests.support import csv_text, collect_sorted_tuples


@pytest.fixture
def source(tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for label in (1, 6, 7):
        (raw_dir / f"{500 + label}.csv").write_text(
            csv_text([label] * 200, value=label)
        )
    return str(raw_dir)


def get_actions(outcomes):
    return [outcome.action for outcome in outcomes]


def test_cli_runs_each_stage_separately(spark, source, out_dir, tmp_path, capsys):
    params_path = tmp_path / "params.json"
    params_path.write_text('{"models": {"logistic_regression": {"max_iter": 5}}}')
    options = [
        "--out",
        out_dir,
        "--params",
        str(params_path),
        "--set",
        "data.window_size=10",
    ]
    assert main(["train", *options]) == 1
    for command in (
        ["preprocess", source],
        ["train"],
        ["evaluate"],
        ["publish", str(tmp_path)],
    ):
        assert main([*command, *options]) == 0
    assert main(["query", "run_overview", f"{out_dir}/run_log", *options]) == 0
    overview_df = spark.read.parquet(f"{out_dir}/run_overview.parquet")
    assert (
        collect_sorted_tuples(overview_df.dropna(), "train_size", "test_size")
        == [(42, 18)] * 3
    )
    assert "model_evaluation" in capsys.readouterr().out


def test_cli_reports_failure_and_status(spark, tmp_path, out_dir, capsys, caplog):
    args = [str(tmp_path / "absent"), "--out", out_dir]
    assert main(["run", *args]) == 1
    assert "stage data_preprocessing failed" in caplog.text
    assert main(["status", *args]) == main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert (
        "evaluation: no complete output" in stdout
        and "\nwindowed_dataset: Write" in stdout
    )


def test_cli_preprocess_keeps_windows_with_null_means(spark, tmp_path, out_dir):
    (tmp_path / "1.csv").write_text("label\n1\n6\n")
    assert (
        main(
            [
                "preprocess",
                str(tmp_path),
                "--out",
                out_dir,
                "--set",
                "data.window_size=1",
            ]
        )
        == 0
    )
    assert spark.read.csv(f"{out_dir}/processed_data.csv", header=True).count() == 2
