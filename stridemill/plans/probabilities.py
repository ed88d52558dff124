"""Predict class probabilities for the live feed with a saved SVM, without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stridemill.errors import InvalidInputError, MissingInputError
from stridemill.functions.channels import channels_finite
from stridemill.models import files
from stridemill.operators.feed import Feed
from stridemill.operators.windowing import windows_per_subject
from stridemill.settings import DEFAULTS, DataSettings
from stridemill.sources import storage


def feed_probabilities(
    readings: DataFrame, model_path: str, settings: DataSettings = DEFAULTS.data
) -> DataFrame:
    """Return the label and a ``p_<label>`` per class for each subject window with six finite means.

    Raises if the model file is missing or invalid, or the model has no probability estimates.
    """
    model_json = storage.read_text(readings.sparkSession, model_path)
    if model_json is None:
        raise MissingInputError(f"there is no saved SVM at {model_path}")
    try:
        model = files.from_json("svm", model_json, min_classes=1)
        probabilities = model.probabilities(
            sorted({*settings.selected_labels, *model.classes})
        )
    except InvalidInputError as exc:
        raise InvalidInputError(f"{model_path} can't be used: {exc}") from exc
    windows = windows_per_subject(Feed(readings), settings.window_size).filter(
        channels_finite()
    )
    return windows.select("subject_id", "window_no", "label", *probabilities)
