"""Catalog of saved models: validation, version resolution and scoring.

The *current* model for a name is the loadable one with the latest ``saved_at``, with ties broken by
the highest ``model_id``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from stridemill.errors import InvalidInputError
from stridemill.functions.channels import channels_finite
from stridemill.models.files import Model, from_json
from stridemill.models.forest import ForestModel
from stridemill.schemas import MODEL_NAMES

logger = logging.getLogger(__name__)

# Loaded models are shipped to every executor, so limit how much model JSON is loaded at a time.
MAX_BYTES_PER_LOAD = 256 * 2**20
MAX_MODELS_PER_LOAD = 32

_SUMMARY_TYPE = pa.struct(
    {
        "class_list": pa.string(),
        "n_trees": pa.int32(),
        "n_nodes": pa.int32(),
        "fault": pa.string(),
    }
)


@dataclass(frozen=True)
class SavedModel:
    """A catalog entry with its deserialized model."""

    model_id: int
    model_name: str
    model: Model


def _summarize_model(model_name: str, text: str | None) -> tuple[str | int | None, ...]:
    try:
        model = from_json(model_name, text)
    except InvalidInputError as error:
        return None, None, None, str(error)
    sizes = (
        (len(model.trees), model.n_nodes)
        if isinstance(model, ForestModel)
        else (None, None)
    )
    return ",".join(map(str, model.classes)), *sizes, None


def build_load_report(catalog: DataFrame) -> DataFrame:
    """Report each model's ``status`` (loaded, broken or missing), classes, size and ``is_current``."""
    is_valid = col("fault").isNull()
    status = (
        when(is_valid, "loaded")
        .when(isnull("model_json"), "missing")
        .otherwise("broken")
    )
    versions = when(is_valid, struct("saved_at", "model_id"))
    current_id = F.max(versions).over(Window.partitionBy("model_name"))["model_id"]
    return _with_summary(catalog).select(
        "model_id",
        "model_name",
        status.alias("status"),
        "class_list",
        "n_trees",
        "n_nodes",
        col("model_id").eqNullSafe(current_id).alias("is_current"),
    )


def _with_summary(catalog: DataFrame) -> DataFrame:
    """Parse each model on the executors and add summary columns; ``fault`` holds any load error."""

    @arrow_udf(from_arrow_type(_SUMMARY_TYPE))
    def summarize(names: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_summarize_model, names.to_pylist(), texts.to_pylist())),
            _SUMMARY_TYPE,
        )

    return catalog.withColumn("summary", summarize("model_name", "model_json")).select(
        "*", "summary.*"
    )


def load_in_groups(catalog: DataFrame) -> Iterator[list[SavedModel]]:
    """Yield the loadable models, newest first, in batches small enough to ship to the executors.

    Models that fail to load are logged and skipped.
    """
    sizes = catalog.select("saved_at", "model_id", octet_length("model_json"))
    ids: list[int] = []
    n_bytes = 0
    for _, model_id, size in sizes.sort(
        desc("saved_at"), desc("model_id")
    ).toLocalIterator():
        if ids and (
            n_bytes + (size or 0) > MAX_BYTES_PER_LOAD
            or len(ids) == MAX_MODELS_PER_LOAD
        ):
            yield _load(catalog, ids)
            ids, n_bytes = [], 0
        ids.append(model_id)
        n_bytes += size or 0
    if ids:
        yield _load(catalog, ids)


def _load(catalog: DataFrame, ids: list[int]) -> list[SavedModel]:
    rows = {
        row.model_id: row for row in catalog.where(col("model_id").isin(ids)).collect()
    }
    models = []
    for row in (rows[model_id] for model_id in ids):
        try:
            model = from_json(row.model_name, row.model_json)
        except InvalidInputError as error:
            _log_skipped_model(row.model_id, row.model_name, str(error))
        else:
            models.append(SavedModel(row.model_id, row.model_name, model))
    return models


def _log_skipped_model(model_id: int, model_name: str, fault: str) -> None:
    logger.warning("skipping model %d (%s): %s", model_id, model_name, fault)


def load_current_models(
    catalog: DataFrame, names: Sequence[str] = MODEL_NAMES
) -> list[SavedModel]:
    """Load the current model, if there is one, for each name in ``names``.

    Every model that fails to load is logged, regardless of its age or name. Validation runs on the
    executors, and only the current models are collected to the driver.
    """
    latest: dict[str, tuple[int, int]] = {}
    validated = _with_summary(catalog).select(
        "model_id", "model_name", unix_micros("saved_at"), "fault"
    )
    for model_id, name, saved_at, error in validated.toLocalIterator(
        prefetchPartitions=True
    ):
        if error:
            _log_skipped_model(model_id, name, error)
        elif name in names:
            latest[name] = max(latest.get(name, ()), (saved_at, model_id))
    return _load(
        catalog, [model_id for _, model_id in sorted(latest.values(), reverse=True)]
    )


def predict_with_models(models: Sequence[SavedModel]) -> Column:
    """Return a generator expression that expands each window into one prediction row per model.

    The output columns are ``model_name``, ``model_id`` and ``prediction``. All models are scored in
    a single pass. The prediction is null unless all six channels are finite.
    """
    is_valid = channels_finite()
    predictions = [
        struct(
            lit(entry.model_name).alias("model_name"),
            lit(entry.model_id).cast("long").alias("model_id"),
            when(is_valid, entry.model.prediction()).alias("prediction"),
        )
        for entry in models
    ]
    null_array = lit(None).cast(
        "array<struct<model_name:string,model_id:long,prediction:int>>"
    )
    return inline(array(*predictions) if predictions else null_array)
