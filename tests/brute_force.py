"""Brute-force reference implementations of the classifiers, used as test oracles."""

from itertools import combinations

import numpy as np

from stridemill.queries.windows_sql import ALL_FINITE
from tests.support import run_sql


def read_usable_windows(data_dir):
    """Return the usable feature windows as a pandas DataFrame indexed by ``window_id``."""
    statement = (
        f"SELECT * FROM feature_windows WHERE label IN (1, 6, 7) AND {ALL_FINITE}"
    )
    return run_sql(data_dir, statement).to_pandas().set_index("window_id")


def predict(model_name, model, features):
    """Predict the class of one row using the contents of a model file."""
    classes = model["classes"]
    if model_name == "random_forest":
        votes = [_predict_tree(tree, features) for tree in model["trees"]]
        return max(classes, key=votes.count)
    scores = [
        sum(weight * value for weight, value in zip(weights, features, strict=True))
        + intercept
        for weights, intercept in zip(
            model["weights"], model["intercepts"], strict=True
        )
    ]
    if model_name == "logistic_regression":
        return classes[scores.index(max(scores))]
    pairs = zip(combinations(classes, 2), scores, strict=True)
    votes = [first if score > 0 else second for (first, second), score in pairs]
    return max(classes, key=votes.count)


def _predict_tree(tree, features):
    node = tree[0]
    while "vote" not in node:
        node = tree[
            node["left" if features[node["feature"]] <= node["threshold"] else "right"]
        ]
    return node["vote"]


def logistic_objective(weights, intercepts, points, labels):
    """Return the total log loss plus an L2 penalty of half the squared weight norm."""
    scores = points @ np.asarray(weights).T + np.asarray(intercepts)
    true_class_scores = scores[labels[:, None] == np.unique(labels)]
    return (np.logaddexp.reduce(scores, axis=1) - true_class_scores).sum() + np.square(
        weights
    ).sum() / 2


def fit_exact_logistic(points, labels):
    """Minimise ``logistic_objective`` by Newton's method and return a dict in model file format."""
    classes = np.unique(labels)
    design = np.column_stack([points, np.ones(len(points))])
    penalty_mask = np.tile([1.0] * points.shape[1] + [0.0], len(classes))
    coefs = np.zeros((len(classes), design.shape[1]))
    for _ in range(60):
        scores = design @ coefs.T
        probs = np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
        errors = probs - (labels[:, None] == classes)
        gradient = (errors.T @ design).ravel() + penalty_mask * coefs.ravel()
        covariance = probs[:, :, None] * (np.eye(len(classes)) - probs[:, None, :])
        hessian = np.einsum("nab,ni,nj->aibj", covariance, design, design).reshape(
            coefs.size, -1
        )
        step = np.linalg.lstsq(hessian + np.diag(penalty_mask), gradient, rcond=1e-12)[
            0
        ]
        coefs -= step.reshape(coefs.shape) / 2
    return {
        "classes": list(classes),
        "weights": coefs[:, :-1],
        "intercepts": coefs[:, -1],
    }


def hinge_objective(weights, intercept, points, signs):
    """Return the total hinge loss plus an L2 penalty of half the squared weight norm."""
    margins = signs * (points @ np.asarray(weights) + intercept)
    return np.maximum(1 - margins, 0).sum() + np.square(weights).sum() / 2


def fit_exact_binary_svm(points, signs):
    """Solve the dual by SMO; return weights, intercept and a lower bound on ``hinge_objective``."""
    duals = np.zeros(len(signs))
    weights = np.zeros(points.shape[1])
    lower = np.minimum(signs, 0)
    upper = np.maximum(signs, 0)
    while True:
        gradient = signs - points @ weights
        i = np.where(duals < upper - 1e-12, gradient, -np.inf).argmax()
        j = np.where(duals > lower + 1e-12, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-4:
            return (
                weights,
                (gradient[i] + gradient[j]) / 2,
                duals @ signs - weights @ weights / 2,
            )
        direction = points[i] - points[j]
        unclipped_step = (gradient[i] - gradient[j]) / max(direction @ direction, 1e-12)
        step = min(unclipped_step, upper[i] - duals[i], duals[j] - lower[j])
        duals[i] += step
        duals[j] -= step
        weights += step * direction


def select_label_pair(points, labels, pair):
    """Return the points with either label and their signs: +1 for the first, -1 for the second."""
    mask = np.isin(labels, pair)
    return points[mask], np.where(labels[mask] == pair[0], 1.0, -1.0)


def fit_exact_svm(points, labels):
    """Fit exact one-vs-one SVMs and return a dict in model file format."""
    classes = list(np.unique(labels))
    pairs = combinations(classes, 2)
    binary_models = [
        fit_exact_binary_svm(*select_label_pair(points, labels, pair)) for pair in pairs
    ]
    weights, intercepts, _ = zip(*binary_models, strict=True)
    return {"classes": classes, "weights": weights, "intercepts": intercepts}


def compute_forest_importances(points, labels, n_trees):
    """Return mean normalised Gini importances from fully grown trees that try every threshold."""
    rng = np.random.default_rng(0)
    one_hot = np.asarray(labels)[:, None] == np.unique(labels)

    def weighted_purity(counts):
        return (counts**2).sum(axis=-1) / counts.sum(axis=-1)

    def find_best_split(indices, feature):
        indices = indices[np.argsort(points[indices, feature])]
        left = one_hot[indices].cumsum(axis=0)
        gains = (
            weighted_purity(left[:-1])
            + weighted_purity(left[-1] - left[:-1])
            - weighted_purity(left[-1])
        )
        gains[np.diff(points[indices, feature]) == 0] = 0
        return gains.max(), feature, np.split(indices, [gains.argmax() + 1])

    decreases = np.zeros((n_trees, points.shape[1]))
    for tree_decreases in decreases:
        nodes = [rng.integers(len(points), size=len(points))]
        while nodes:
            indices = nodes.pop()
            if one_hot[indices].any(axis=0).sum() > 1:
                candidates = rng.choice(points.shape[1], 2, replace=False)
                gain, feature, children = max(
                    find_best_split(indices, feature) for feature in candidates
                )
                tree_decreases[feature] += gain
                nodes += children if gain > 1e-9 else []
    return (decreases / decreases.sum(axis=1, keepdims=True)).mean(axis=0)
