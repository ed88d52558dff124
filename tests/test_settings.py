import pytest

from stridemill.settings import Settings


def test_settings_file_overrides_only_specified_keys(tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "settings.yaml"
    path.write_text(
        "data: {selected_labels: [2, 3]}\n"
        "models: {svm: {probability: true, c: 2}}\n"
        "mlflow: {experiment_name: stairs}\n"
    )
    settings = Settings.from_file(str(path))
    assert (settings.data.selected_labels, settings.data.window_size) == ((2, 3), 20)
    assert (settings.models.svm.probability, settings.models.svm.c) == (True, 2.0)
    assert settings.models.random_forest == Settings().models.random_forest
    assert settings.tracking.experiment_name == "stairs"


@pytest.mark.parametrize(
    "changes",
    [
        {"data.windowsize": 10},
        {"data": 10},
        {"data.window_size": 0},
        {"data.window_size": 2.5},
        {"data.window_size.rows": 2},
        {"data.test_size": 1},
        {"data.selected_labels": []},
        {"preprocessing.undersampling": "no"},
        {"models.svm.kernel": "rbf"},
    ],
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError):
        Settings().updated(changes)
