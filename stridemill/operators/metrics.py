"""Classification metrics.

All metrics derive from confusion matrix *cells*: the count ``n`` of each true ``label`` and
``prediction`` pair, grouped by ``keys``. Predictions are scanned once to build the cells, and all
later steps run on that small aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from stridemill.functions.numeric import all_of, ratio_or_zero
from stridemill.operators.counting import count_distinct_and_total
from stridemill.schemas import MODEL_NAMES

MODEL_KEY = ["eval_id", "model_name"]
SCORES = ("precision_score", "recall_score", "f1_score")

# Display names used in reports for the two averages and the four metric columns.
MACRO, WEIGHTED = "macro avg", "weighted avg"
REPORT_METRICS = {
    "precision_score": "precision",
    "recall_score": "recall",
    "f1_score": "f1-score",
    "support": "support",
}


def scorable(predictions: DataFrame) -> DataFrame:
    """Filter to rows with a non-null model key, label and prediction."""
    required_cols = [*MODEL_KEY, "label", "prediction"]
    return predictions.filter(all_of(col(name).isNotNull() for name in required_cols))


def count_confusion_cells(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate logged predictions into confusion matrix cells, counting duplicates once."""
    group_cols = [*keys, "label", "prediction"]
    return count_distinct_and_total(
        scorable(predictions), group_cols, MODEL_KEY, "window_no"
    ).select(*group_cols, "n")


def is_right() -> Column:
    """Return whether the prediction equals the label."""
    return col("label") == col("prediction")


def hits() -> Column:
    """Return a cell's count of correct predictions: ``n`` on the diagonal, otherwise 0."""
    return when(is_right(), col("n")).otherwise(0)


def compute_accuracies(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count ``n``, ``n_correct`` and ``accuracy`` per group."""
    totals = cells.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum(hits()).alias("n_correct")
    )
    return totals.withColumn("accuracy", col("n_correct") / col("n"))


def build_confusion_matrix(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a dense, zero-filled confusion matrix per group, with its accuracy on every row.

    Classes come from the ``classes`` column if present, otherwise from the observed label codes.
    """
    if "classes" in cells.columns:
        classes = first("classes")
    else:
        classes = array_union(collect_set("label"), collect_set("prediction"))
    join_keys = [*keys, "label", "prediction"]
    return (
        cells.groupBy(*keys)
        .agg(classes.alias("classes"), (F.sum(hits()) / F.sum("n")).alias("accuracy"))
        .withColumn("label", explode("classes"))
        .withColumn("prediction", explode("classes"))
        .join(cells.select(*join_keys, "n"), join_keys, "left")
        .select(*join_keys, coalesce("n", lit(0)).alias("n"), "accuracy")
    )


def compute_class_scores(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support for every class seen as a label or prediction."""
    zero, n = lit(0).cast("long"), col("n")

    def pack_counts(
        class_col: str, support: Column, predicted: Column, true_positives: Column
    ) -> Column:
        return struct(
            col(class_col).alias("label"),
            support.alias("support"),
            predicted.alias("predicted"),
            true_positives.alias("hits"),
        )

    class_counts = array(
        pack_counts("label", n, zero, hits()), pack_counts("prediction", zero, n, zero)
    )
    support = F.sum("support")
    predicted = F.sum("predicted")
    true_positives = F.sum("hits")
    return (
        cells.select(*keys, inline(class_counts))
        .groupBy(*keys, "label")
        .agg(
            ratio_or_zero(true_positives, predicted).alias("precision_score"),
            ratio_or_zero(true_positives, support).alias("recall_score"),
            ratio_or_zero(2 * true_positives, support + predicted).alias("f1_score"),
            support.alias("support"),
        )
    )


def score_averages_expr() -> Column:
    """Aggregate class scores into an array of their macro and support-weighted averages."""
    support = F.sum("support")
    macro = [avg(score).alias(score) for score in SCORES]
    weighted = [
        (F.sum(col(score) * col("support")) / support).alias(score) for score in SCORES
    ]
    return array(
        struct(lit(MACRO).alias("scope"), *macro, support.alias("support")),
        struct(lit(WEIGHTED).alias("scope"), *weighted, support.alias("support")),
    )


def compute_score_averages(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a macro and a weighted average row per group, distinguished by ``scope``."""
    averages = scores.groupBy(*keys).agg(score_averages_expr().alias("averages"))
    return averages.select(*keys, inline("averages"))


def flatten_class_report(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the classification report to keys such as ``6_recall`` or ``macro avg_f1-score``."""
    scores = compute_class_scores(cells, keys)
    per_class = scores.withColumn("scope", col("label").cast("string")).drop("label")
    report = per_class.unionByName(compute_score_averages(scores, keys))
    values = [
        col(column).cast("double").alias(name)
        for column, name in REPORT_METRICS.items()
    ]
    return report.unpivot([*keys, "scope"], values, "metric", "value_double").select(
        *keys, concat_ws("_", "scope", "metric").alias("entry_key"), "value_double"
    )


def model_precedence() -> Column:
    """Return the tie-breaking sort key: ``MODEL_NAMES`` order first, then other models by name."""
    ranks = [
        when(col("model_name") == name, rank) for rank, name in enumerate(MODEL_NAMES)
    ]
    return struct(coalesce(*ranks, lit(len(MODEL_NAMES))).alias("rank"), "model_name")


def select_best_models(model_accuracies: DataFrame) -> DataFrame:
    """Select the most accurate model per evaluation, with counts of all models and tied models."""
    accuracy_groups = model_accuracies.groupBy("eval_id", "accuracy").agg(
        F.min(model_precedence())["model_name"].alias("model_name"),
        F.count("*").cast("int").alias("n_tied"),
    )
    return (
        accuracy_groups.groupBy("eval_id")
        .agg(
            F.max(struct("accuracy", "model_name", "n_tied")).alias("best"),
            F.sum("n_tied").cast("int").alias("n_models"),
        )
        .select(
            "eval_id", "best.model_name", "best.accuracy", "n_models", "best.n_tied"
        )
    )


def with_bootstrap_bounds(
    model_accuracies: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Add each accuracy's bootstrap confidence interval as ``lower_bound`` and ``upper_bound``.

    The number of correct predictions in a resample is binomial, so no resampling is needed. The
    bounds are that distribution's quantiles, approximated by the Cornish-Fisher expansion with its
    skewness term.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    n, accuracy = col("n"), col("accuracy")
    centre = col("n_correct") + (z * z - 1) * (1 - 2 * accuracy) / 6
    margin = z * sqrt(n * accuracy * (1 - accuracy))

    def compute_bound(count: Column, low: Column, high: Column) -> Column:
        estimate = when(margin > 0, F.round(count) / n).otherwise(accuracy)
        return least(greatest(estimate, low), high)

    return model_accuracies.withColumns(
        {
            "lower_bound": compute_bound(centre - margin, lit(0.0), accuracy),
            "upper_bound": compute_bound(centre + margin, accuracy, lit(1.0)),
        }
    )
