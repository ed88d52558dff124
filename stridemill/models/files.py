"""Serialize models to and from portable JSON.

A model file is a JSON object with ``classes`` (label codes in ascending order) and fields that
depend on the model name:

- ``logistic_regression``: ``weights`` (six numbers per class) and ``intercepts`` (one per class).
- ``svm``: the same fields per class pair, in the order (1st, 2nd), (1st, 3rd) ... (2nd, 3rd) ...,
  and optionally ``calibration``, a logistic regression that provides class probabilities.
- ``random_forest``: ``trees``, each a list of nodes, root first. A node is a leaf ``{vote}`` or a
  split ``{feature, threshold, left, right}``, where ``left`` and ``right`` index later nodes.

Unknown fields are ignored.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import suppress
from typing import Any

import numpy as np

from stridemill.errors import InvalidInputError
from stridemill.functions.strict_json import parse_object
from stridemill.models import forest
from stridemill.models.forest import ForestModel
from stridemill.models.linear import LogisticModel, SvmModel
from stridemill.schemas import CHANNELS

Model = ForestModel | LogisticModel | SvmModel

_LABEL_CODES = range(-(2**31), 2**31)


def to_json(model: Model) -> str:
    """Serialize a model to a JSON string."""
    return "".join(iter_json_chunks(model))


def iter_json_chunks(model: Model) -> Iterator[str]:
    """Yield a model's JSON in chunks. Forests are serialized one tree at a time."""
    if not isinstance(model, ForestModel):
        yield _to_compact_json(_serialize_linear_model(model))
        return
    yield f'{{"classes":{_to_compact_json(model.classes)},"trees":['
    for tree_index, tree in enumerate(model.trees):
        nodes = [
            (
                {"vote": model.classes[vote]}
                if feature == forest.LEAF
                else {
                    "feature": feature,
                    "threshold": threshold,
                    "left": left,
                    "right": right,
                }
            )
            for threshold, feature, left, right, vote in tree.tolist()
        ]
        yield ("," if tree_index else "") + _to_compact_json(nodes)
    yield "]}"


def _to_compact_json(value: Any) -> str:
    return json.dumps(value, separators=(",", ":"), allow_nan=False)


def _serialize_linear_model(model: LogisticModel | SvmModel) -> dict[str, Any]:
    payload = {
        "classes": model.classes,
        "weights": model.weights.tolist(),
        "intercepts": model.intercepts.tolist(),
    }
    if isinstance(model, SvmModel) and model.calibration:
        payload["calibration"] = _serialize_linear_model(model.calibration)
    return payload


def from_json(model_name: str, text: str | None, min_classes: int = 2) -> Model:
    """Deserialize a model. Raises ``InvalidInputError`` if the JSON is missing or invalid."""
    _require(text is not None, "the file is missing")
    payload = parse_object(text)
    _require(payload is not None, "the file is not a valid JSON object")
    classes = tuple(
        _require_int(code, _LABEL_CODES)
        for code in _require_list(payload.get("classes"))
    )
    _require(len(classes) >= min_classes, "there are too few classes")
    _require(list(classes) == sorted(set(classes)), "the classes don't ascend")

    if model_name == "random_forest":
        trees = _require_list(payload.get("trees"))
        return ForestModel(classes, [_parse_tree(nodes, classes) for nodes in trees])
    if model_name == "logistic_regression":
        return _parse_logistic_model(payload, classes)
    _require(model_name == "svm", "the model name is unknown")
    calibration = None
    with suppress(InvalidInputError):
        calibration = _parse_logistic_model(payload.get("calibration"), classes)
    return SvmModel(
        classes, *_parse_coefficients(payload, math.comb(len(classes), 2)), calibration
    )


def _parse_logistic_model(payload: Any, classes: tuple[int, ...]) -> LogisticModel:
    return LogisticModel(classes, *_parse_coefficients(payload, len(classes)))


def _parse_coefficients(payload: Any, n_scores: int) -> tuple[np.ndarray, np.ndarray]:
    _require(isinstance(payload, dict), "the coefficients are not in an object")
    weights = [
        [_require_number(weight) for weight in _require_list(row, len(CHANNELS))]
        for row in _require_list(payload.get("weights"), n_scores)
    ]
    intercepts = [
        _require_number(value)
        for value in _require_list(payload.get("intercepts"), n_scores)
    ]
    return np.array(weights), np.array(intercepts)


def _parse_tree(nodes: Any, classes: tuple[int, ...]) -> np.ndarray:
    parsed = []
    for node_index, node in enumerate(_require_list(nodes)):
        _require(isinstance(node, dict), "a node is not an object")
        if "vote" in node:
            parsed.append(
                forest.leaf(classes.index(_require_int(node["vote"], classes)))
            )
            continue
        child_range = range(node_index + 1, len(nodes))
        feature = _require_int(node.get("feature"), range(len(CHANNELS)))
        left, right = (
            _require_int(node.get(side), child_range) for side in ("left", "right")
        )
        parsed.append(
            forest.make_split_node(
                feature, _require_number(node.get("threshold")), left, right
            )
        )
    return np.array(parsed, forest.NODE)


def _require_list(value: Any, length: int | None = None) -> list:
    """Validate that ``value`` is a list of the given length, or non-empty if none is given."""
    _require(isinstance(value, list), "a list is absent or of another type")
    _require(
        len(value) > 0 if length is None else len(value) == length,
        "a list has a wrong length",
    )
    return value


def _require_number(value: Any) -> float:
    _require(isinstance(value, float), "a number is absent or of another type")
    return value


def _require_int(value: Any, allowed: range | tuple[int, ...]) -> int:
    _require(
        _require_number(value).is_integer() and int(value) in allowed,
        "a code or position is invalid",
    )
    return int(value)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise InvalidInputError(message)
