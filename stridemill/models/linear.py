"""Logistic regression and linear SVM, scored with column expressions entirely in the JVM."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    element_at,
    exp,
    lit,
    log,
)

from stridemill.errors import InvalidInputError
from stridemill.functions.numeric import sum_of
from stridemill.schemas import CHANNELS


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Base linear classifier: ascending label codes, and six weights and an intercept per score."""

    classes: tuple[int, ...]
    weights: np.ndarray
    intercepts: np.ndarray

    def scores(self) -> list[Column]:
        """Return the decision scores, each a weighted sum of the channels plus an intercept."""
        channels = [col(channel) for channel in CHANNELS]
        return [
            sum_of(value * weight for value, weight in zip(channels, row, strict=True))
            + intercept
            for row, intercept in zip(
                self.weights.tolist(), self.intercepts.tolist(), strict=True
            )
        ]

    def _class_with_most(self, class_scores: Sequence[Column]) -> Column:
        """Return the class with the highest score, breaking ties by smallest label."""
        values = array(*class_scores)
        max_position = array_position(values, array_max(values)).cast("int")
        return element_at(lit(list(self.classes)), max_position)


@dataclass(frozen=True, eq=False)
class LogisticModel(LinearModel):
    """Multinomial logistic regression with one score per class."""

    def prediction(self) -> Column:
        """Predict the class with the highest score."""
        return self._class_with_most(self.scores())

    def log_probabilities(self) -> dict[int, Column]:
        """Return the natural logarithm of each class's softmax probability."""
        scores = self.scores()
        max_score = array_max(array(*scores))
        shifted = [score - max_score for score in scores]
        log_sum_exp = log(sum_of(exp(score) for score in shifted))
        return dict(
            zip(self.classes, [score - log_sum_exp for score in shifted], strict=True)
        )


@dataclass(frozen=True, eq=False)
class SvmModel(LinearModel):
    """One-vs-one linear SVM with one score per class pair, positive for the pair's first class.

    ``calibration``, if fitted, provides class probabilities.
    """

    calibration: LogisticModel | None = None

    @property
    def pairs(self) -> list[tuple[int, int]]:
        """Class pairs, in the same order as the scores."""
        return list(combinations(self.classes, 2))

    def prediction(self) -> Column:
        """Predict the class with the most pairwise votes."""
        votes = {label: lit(0) for label in self.classes}
        for (first, second), score in zip(self.pairs, self.scores(), strict=True):
            first_wins = (score > 0).cast("int")
            votes[first] += first_wins
            votes[second] += 1 - first_wins
        return self._class_with_most(list(votes.values()))

    def probabilities(self, labels: Sequence[int]) -> list[Column]:
        """Return each label's calibrated probability as ``p_<label>``; 0 if unseen in training."""
        if self.calibration is None:
            raise InvalidInputError(
                "the SVM has no probabilities; train it with probability: true"
            )
        probs = {
            label: exp(log_prob)
            for label, log_prob in self.calibration.log_probabilities().items()
        }
        return [probs.get(label, lit(0.0)).alias(f"p_{label}") for label in labels]
