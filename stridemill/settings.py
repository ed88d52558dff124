"""Configuration shared by the preprocessing, training and evaluation stages."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from pathlib import Path
from typing import Any

from stridemill.schemas import SELECTED_LABELS, WINDOW_SIZE

# Config files often name their tracking section after the tracking tool.
_ALIASES = {"mlflow": "tracking"}


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class DataSettings:
    """Settings for windowing, label selection and the train/test split."""

    window_size: int = WINDOW_SIZE
    selected_labels: tuple[int, ...] = SELECTED_LABELS
    test_size: float = 0.3
    random_state: int = 42

    def __post_init__(self) -> None:
        _require(self.window_size >= 1, "window_size must be at least 1")
        _require(len(self.selected_labels) > 0, "selected_labels must not be empty")
        _require(0 < self.test_size < 1, "test_size must lie between 0 and 1")


@dataclass(frozen=True)
class PreprocessingSettings:
    """Settings for undersampling every class to the size of the minority class."""

    undersampling: bool = True
    undersampling_random_state: int = 42


@dataclass(frozen=True)
class ForestSettings:
    """Random forest settings (Gini impurity, bootstrap samples, two random channels per split).

    Trees grow until their leaves are pure or reach ``max_depth``, so model size grows with the
    training set. ``max_train_rows`` caps the labelled training rows by stratified sampling,
    seeded with ``random_state``. Predictions are still made for every row.
    Split thresholds for each channel are chosen from ``max_bins`` quantiles.
    """

    n_estimators: int = 100
    random_state: int = 42
    max_depth: int = 30
    max_bins: int = 256
    max_train_rows: int = 250_000

    def __post_init__(self) -> None:
        _require(self.max_train_rows >= 1, "max_train_rows must be at least 1")


@dataclass(frozen=True)
class LogisticSettings:
    """Settings for softmax regression, which minimises ``c * log_loss + 0.5 * ||weights||^2``."""

    multi_class: str = "multinomial"
    solver: str = "lbfgs"
    max_iter: int = 1000
    c: float = 1.0

    def __post_init__(self) -> None:
        _require(self.multi_class == "multinomial", "multi_class must be multinomial")
        _require(self.solver == "lbfgs", "solver must be lbfgs")
        _require(self.c > 0, "c must be positive")


@dataclass(frozen=True)
class SvmSettings:
    """One-vs-one SVM settings. ``probability`` adds probability calibration to the saved model."""

    kernel: str = "linear"
    probability: bool = True
    max_iter: int = 1000
    c: float = 1.0

    def __post_init__(self) -> None:
        _require(self.kernel == "linear", "kernel must be linear")
        _require(self.c > 0, "c must be positive")


@dataclass(frozen=True)
class ModelSettings:
    """Settings for each classifier, keyed by model name."""

    random_forest: ForestSettings = ForestSettings()
    logistic_regression: LogisticSettings = LogisticSettings()
    svm: SvmSettings = SvmSettings()


@dataclass(frozen=True)
class TrackingSettings:
    """The experiment name and the run log path, relative to the output directory."""

    experiment_name: str = "activity_recognition"
    tracking_uri: str = "run_log"


@dataclass(frozen=True)
class Settings:
    """All pipeline settings, grouped by config file section."""

    data: DataSettings = DataSettings()
    preprocessing: PreprocessingSettings = PreprocessingSettings()
    models: ModelSettings = ModelSettings()
    tracking: TrackingSettings = TrackingSettings()

    def updated(self, overrides: Mapping[str, Any]) -> Settings:
        """A copy with some values changed; keys are nested or dotted (``data.window_size``)."""
        return _apply_overrides(self, overrides)

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from a JSON or YAML file, using defaults for omitted values."""
        text = Path(path).read_text(encoding="utf-8")
        if path.endswith(".json"):
            return cls().updated(json.loads(text))
        try:
            import yaml
        except ImportError as error:
            raise ValueError(
                f"reading {path} needs PyYAML; JSON files don't"
            ) from error
        return cls().updated(yaml.safe_load(text) or {})


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    field_names = {field.name for field in fields(section)}
    for key, value in overrides.items():
        name, _, subkey = key.partition(".")
        name = _ALIASES.get(name, name)
        _require(
            name in field_names,
            f"unknown setting {name!r}; expected one of {sorted(field_names)}",
        )
        current = getattr(section, name)
        if subkey:
            value = {subkey: value}
        if is_dataclass(current):
            _require(isinstance(value, Mapping), f"{name} is a section, not a value")
            value = _apply_overrides(current, value)
        else:
            value = _coerce_value(name, value, type(current))
        section = replace(section, **{name: value})
    return section


def _coerce_value(name: str, value: Any, target_type: type) -> Any:
    accepted_types = {float: (float, int), tuple: (tuple, list)}.get(
        target_type, (target_type,)
    )
    _require(
        type(value) in accepted_types,
        f"{name} must be of type {target_type.__name__}, not {value!r}",
    )
    return target_type(value)


DEFAULTS = Settings()
