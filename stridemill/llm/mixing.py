"""Mix sources to target weights with pivotal sampling, using only DataFrame functions.

A source with a sampling rate of 1.4 contributes every document once, plus a second copy with
probability 0.4. Independent Bernoulli sampling would miss the target by many documents. Pivotal
sampling (dependent rounding) instead transfers expected word counts between pairs of documents,
randomly and without bias, until one has an inclusion probability of 0 or 1. The other carries the
residual up a reduction tree. Only the residual at each source's root is rounded, so a source misses
its target by at most half a document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from stridemill.llm.skew import salted_join
from stridemill.llm.steps import CheckpointManager
from stridemill.llm.tables import WORD_PATTERN

FAN_IN = 128


@dataclass(frozen=True)
class MixConfig:
    """Target size and per-source weights of the mix.

    ``weights`` is either a mapping from source to weight (default 0) or a sequence cycled over the
    sources in code point order, nulls last. ``share`` is the mix size as a fraction of the corpus
    word count. Each source is capped at ``max_copies`` times its size, and the excess is
    redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_copies: int = 3
    seed: int = 42


def plan_mix(docs: DataFrame, config: MixConfig | None = None) -> DataFrame:
    """Compute how many times each row of ``docs`` appears in the mix.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    ``n_copies`` and the sampled word count ``taken``. The result is deterministic for the same rows
    and seed.

    Null ``source`` and ``doc_id`` are treated as regular values. A text with no words has size 0
    and is sampled independently at its source's rate; a source with no words contributes nothing.
    Texts are never truncated. Duplicate rows all count toward the size and get the same number of
    copies. Other columns are ignored, and empty input produces an empty plan.
    """
    units = _compute_copy_counts(docs, config or MixConfig())
    return _replicate_rows(units, "n_rows").select(
        "unit.doc_id",
        "unit.source",
        "size",
        "source_size",
        "target",
        "n_copies",
        (col("size") * col("n_copies")).alias("taken"),
    )


def mix_sources(docs: DataFrame, config: MixConfig | None = None) -> DataFrame:
    """Resample the rows of ``docs`` according to ``plan_mix``, preserving all columns."""
    copy_counts = (
        _compute_copy_counts(docs, config or MixConfig())
        .filter(col("n_copies") > 0)
        .select("unit", "n_copies")
    )
    keyed_docs = docs.select(_sampling_key(), struct("*").alias("row"))
    return _replicate_rows(keyed_docs.join(copy_counts, "unit"), "n_copies").select(
        "row.*"
    )


def _sampling_key() -> Column:
    """Build the sampling unit key, which a document shares with its duplicate rows."""
    return struct("doc_id", "source", xxhash64("text").alias("text_hash")).alias("unit")


def _replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    return df.withColumn("copy_no", explode(sequence(lit(1), count_column))).drop(
        "copy_no"
    )


def _deterministic_uniform(unit: Column, seed: int, stream_id: int) -> Column:
    """Return a hash-based uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), lit(stream_id), unit), 11) / float(
        2**53
    )


def _compute_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the sizes, source target and ``n_copies`` for each sampling ``unit``."""
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    with CheckpointManager() as checkpoints:
        units, n_units = checkpoints.counted(
            docs.groupBy(_sampling_key(), size.alias("size"))
            .agg(count("*").alias("n_rows"))
            .withColumn("pool", struct("unit.source"))
        )
        sources = _compute_source_stats(units, config, checkpoints)
        words_per_weight, max_pool_size = _solve_words_per_weight(sources, config)
        target = least(
            col("weight") * words_per_weight,
            col("source_size") * float(config.max_copies),
        )
        targets = sources.select("pool", "source_size", target.alias("target"))
        units = salted_join(units, targets, "pool", "unit", n_units)

        rate = coalesce(try_divide("target", "source_size"), lit(0.0))
        n_words = (col("size") * col("n_rows")).cast("double")
        mass = n_words * (rate % 1)
        candidate = struct("unit", n_words.alias("words"), mass.alias("mass")).alias(
            "stake"
        )
        candidates = units.filter(mass > 0).select("pool", candidate)
        selected_units = _pivotal_sample(
            candidates, max_pool_size, config.seed, checkpoints
        )
        is_bernoulli_selected = (col("size") == 0) & (
            _deterministic_uniform(col("unit"), config.seed, 0) < rate % 1
        )
        n_copies = floor(rate) + coalesce("has_won", is_bernoulli_selected).cast("long")
        return checkpoints.result(
            units.join(
                selected_units.withColumn("has_won", lit(True)), "unit", "left"
            ).select(
                "unit",
                "n_rows",
                "size",
                "source_size",
                "target",
                n_copies.alias("n_copies"),
            )
        )


def _compute_source_stats(
    units: DataFrame, config: MixConfig, checkpoints: CheckpointManager
) -> DataFrame:
    """Compute ``source_size``, ``n_units`` and ``weight`` for each source, keyed by ``pool``."""
    sources = units.groupBy("pool").agg(
        F.sum(col("size") * col("n_rows")).alias("source_size"),
        count("*").alias("n_units"),
    )
    source_name = col("pool.source")
    if isinstance(config.weights, Mapping):
        named_weights = {
            key: float(weight)
            for key, weight in config.weights.items()
            if key is not None
        }
        weights = create_map(
            *(lit(item) for entry in named_weights.items() for item in entry)
        )
        weight = when(
            source_name.isNull(), float(config.weights.get(None, 0))
        ).otherwise(try_element_at(weights.cast("map<string, double>"), source_name))
        return checkpoints.store(
            sources.withColumn("weight", coalesce(weight, lit(0.0)))
        )

    # Source cardinality can be high (e.g. one per host), so rank within range partitions and
    # send only the partition counts through a single task.
    order = source_name.asc_nulls_last()
    partitioned = sources.repartitionByRange(order)
    partitioned = checkpoints.store(
        partitioned.withColumn("range", spark_partition_id())
    )
    preceding_count = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", preceding_count.alias("offset"))
    )
    rank = (
        col("offset")
        + row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    weight_cycle = lit([float(weight) for weight in config.weights])
    weight = weight_cycle[(rank % len(config.weights)).cast("int")]
    return checkpoints.store(
        partitioned.join(offsets, "range").withColumn("weight", weight)
    )


def _solve_words_per_weight(sources: DataFrame, config: MixConfig) -> tuple[float, int]:
    """Return the words per unit of weight for uncapped sources, and the maximum ``n_units``.

    Uses water-filling: each iteration caps the sources that reach their limit and redistributes
    the excess to the rest.
    """
    cap = col("source_size") * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight, max_pool_size = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            F.max("n_units"),
        ).first()
        next_estimate = (
            (total_words * config.share - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight, max_pool_size or 0
        words_per_weight = next_estimate


def _pivotal_sample(
    candidates: DataFrame, max_pool_size: int, seed: int, checkpoints: CheckpointManager
) -> DataFrame:
    """Return the ``unit`` of every candidate selected for an extra copy.

    A candidate's ``mass`` is its ``words`` times its inclusion probability. Each node of a pool's
    reduction tree reduces about ``FAN_IN`` candidates to a list of selected units and one residual
    candidate, regardless of pool size.
    """
    height = next(levels for levels in range(1, 64) if FAN_IN**levels >= max_pool_size)
    empty_selection = array().cast(
        ArrayType(candidates.schema["stake"].dataType["unit"].dataType)
    )
    selected_by_level = []
    for level in range(1, height + 1):
        node_id = floor(
            _deterministic_uniform(col("stake.unit"), seed, -1)
            * FAN_IN ** (height - level)
        )
        node_candidates = col("entrants")
        reduced = aggregate(
            F.slice(node_candidates, 2, F.size(node_candidates)),
            struct(node_candidates[0].alias("stake"), empty_selection.alias("winners")),
            _make_pivotal_step(seed, level),
        )
        nodes = candidates.groupBy("pool", node_id).agg(
            sort_array(collect_list("stake")).alias("entrants")
        )
        candidates = checkpoints.store(nodes.select("pool", inline(array(reduced))))
        selected_by_level.append(candidates.select(explode("winners").alias("unit")))
    selected_units = candidates.filter(
        2 * col("stake.mass") >= col("stake.words")
    ).select("stake.unit")
    for units in selected_by_level:
        selected_units = selected_units.union(units)
    return selected_units


def _make_pivotal_step(seed: int, level: int) -> Callable[[Column, Column], Column]:
    """Build the ``F.aggregate`` merge function that pairs the residual with the next candidate.

    One of the two receives the other's mass, up to its own word count, with a probability that
    preserves both expected values. If the recipient reaches its word count, it is selected;
    otherwise the donor has no mass left and is dropped.
    """

    def merge(acc: Column, candidate: Column) -> Column:
        residual = acc["stake"]
        total_mass = residual["mass"] + candidate["mass"]
        max_mass = least(residual["words"], total_mass)
        min_mass = greatest(total_mass - candidate["words"], lit(0))
        uniform = _deterministic_uniform(candidate["unit"], seed, level)

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            selected_state = struct(
                donor.withField("mass", total_mass - recipient["words"]).alias("stake"),
                array_append(acc["winners"], recipient["unit"]).alias("winners"),
            )
            pending_state = acc.withField(
                "stake", recipient.withField("mass", total_mass)
            )
            return when(total_mass >= recipient["words"], selected_state).otherwise(
                pending_state
            )

        residual_receives = (
            min_mass + uniform * (max_mass - min_mass) < residual["mass"]
        )
        to_residual = transfer_mass(residual, candidate)
        to_candidate = transfer_mass(candidate, residual)
        return when(residual_receives, to_residual).otherwise(to_candidate)

    return merge
