"""Remove exact and near-duplicate lines from a corpus, keeping the first occurrence.

Only DataFrame functions are used, so no Python runs on the executors.

1. Compute MinHash LSH band keys for each line and deduplicate exact matches.
2. Select a leader for each LSH bucket. Lines that share a leader in any band form a candidate
   group. Each is verified against the leader, so a large cluster costs one comparison per line.
3. Run union-find on the verified edges. If a group still spans several connected components,
   compare the lines outside the largest with the rest in blocks, so no candidate pair is missed.
4. Keep the first line of each component.

Shingle hashes are eight times the size of their text, so they are never stored or shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    ltrim,
    pmod,
    posexplode,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from stridemill.llm.minhash import MinHash, select_before_explode
from stridemill.llm.skew import salted_join
from stridemill.llm.steps import CheckpointManager
from stridemill.llm.tables import digest, document_key, key_by_document
from stridemill.llm.union_find import find_roots
from stridemill.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    join_with_prefilter,
)

LINES_PER_BLOCK = 256
# Each pass over block pairs shuffles this fraction of the corpus' lines, subject to the minimum.
PASS_FRACTION = 1 / 8
MIN_PASS_LINES = 100_000
MAX_COPIES_PER_JOIN_KEY = 1000

_MAX_BLOCK_GROWTH = 4
# When sizing blocks, a line counts once per this many shingles that differ from its leader.
_SHINGLES_PER_BLOCK_LINE = 512
_PARITY_WORDS = 8
_SMALL_BUCKET_LINES = 64
_POSITION_FIELDS = ("number", "text_hash", "line_no")
# Checkpoints hold mostly hashes, which don't benefit from dictionary encoding.
_PLAIN_ENCODING = {"parquet.enable.dictionary": "false"}


def dedup_lines(
    docs: DataFrame, minhash: MinHash | None = None, removed_column: str | None = None
) -> DataFrame:
    """Return all rows of ``docs``, keeping only the first of any near-duplicate lines in ``text``.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last) and position. Two lines
    match if the Jaccard similarity of their character shingles meets the threshold, and matches are
    transitive. ``removed_column`` names an optional output column for the number of lines removed.

    Blank lines are always kept, null text stays null, and text with all its lines removed becomes
    empty. Lines are compared without truncation. Rows with the same ``doc_id`` and ``text`` are
    treated as one document and get the same result. Other columns pass through regardless of name,
    and empty input produces empty output.
    """
    minhash = minhash or MinHash()
    with CheckpointManager(_PLAIN_ENCODING) as checkpoints:
        lines, n_lines = _flag_exact_duplicates(docs, minhash, checkpoints)
        exact_duplicates = checkpoints.store(lines.filter("is_repeat").select("place"))
        distinct = _distinct_lines(docs, lines, minhash, checkpoints)
        pairs, n_pairs = _find_candidate_pairs(distinct, minhash, checkpoints)
        checkpoints.release(lines)
        groups = _verify_candidate_pairs(docs, pairs, n_pairs, minhash, checkpoints)
        roots = find_roots(
            groups.filter("is_linked").select("place", "leader"), checkpoints
        )
        pass_size = max(PASS_FRACTION * n_lines, MIN_PASS_LINES)
        edges = _find_cross_component_edges(
            groups, n_pairs, roots, pass_size, minhash, checkpoints
        )
        merged_roots = find_roots(edges, checkpoints)
        removed = checkpoints.result(
            exact_duplicates.union(roots.union(merged_roots).select("node"))
            .groupBy("place.number", "place.text_hash")
            .agg(collect_set("place.line_no").alias("removed"))
            .select(struct("number", "text_hash").alias("document"), "removed")
        )
    return _remove_lines(docs, removed, removed_column)


def _document_key_from_position(position_column: str) -> Column:
    return struct(f"{position_column}.number", f"{position_column}.text_hash").alias(
        "document"
    )


def _flag_exact_duplicates(
    docs: DataFrame, minhash: MinHash, checkpoints: CheckpointManager
) -> tuple[DataFrame, int]:
    """Return each line's position (``place``) and ``is_repeat`` flag, plus the line count.

    The first occurrence of each line carries its ``n_copies`` and band keys.
    """
    line_texts = (
        select_before_explode(docs, document_key().alias("document"), "text")
        .select("document.*", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(ltrim("line", lit(" \t\v\f\r")) != "")
        .withColumn("digest", digest("line"))
        .select(*_POSITION_FIELDS, "digest.*", "line")
    )
    lines, n_lines = checkpoints.counted(
        minhash.band_keys(
            line_texts, [*_POSITION_FIELDS, "high", "low"], reject_early=True
        )
        .withColumn("place", struct(*_POSITION_FIELDS))
        .drop(*_POSITION_FIELDS)
    )
    duplicates, n_duplicates = checkpoints.counted(
        lines.groupBy("high", "low")
        .agg(F.min("place").alias("first"), count("*").alias("n_copies"))
        .filter(col("n_copies") > 1)
    )
    is_repeat = coalesce(col("first") != col("place"), lit(False))
    flagged = _with_first_occurrence(lines, n_lines, duplicates, n_duplicates).select(
        "place",
        is_repeat.alias("is_repeat"),
        coalesce("n_copies", lit(1)).alias("n_copies"),
        *(
            when(~is_repeat, col(key)).alias(key)
            for key in ("bands", "sketch", "inconclusive")
        ),
    )
    flagged = checkpoints.store(flagged)
    checkpoints.release(lines, duplicates)
    return flagged, n_lines


def _with_first_occurrence(
    lines: DataFrame, n_lines: int, duplicates: DataFrame, n_duplicates: int
) -> DataFrame:
    """Add the ``first`` position to duplicated lines, and ``n_copies`` to each first occurrence."""
    join_keys = ["high", "low"]
    if is_broadcastable(n_duplicates):
        return lines.join(broadcast(duplicates), join_keys, "left")
    # Resolve duplicates of hot keys up front, so they can be salted across tasks to avoid skew.
    hot_keys = duplicates.filter(col("n_copies") > MAX_COPIES_PER_JOIN_KEY)
    hot_keys = hot_keys.select(*join_keys, col("first").alias("known_first"))
    salt = when(col("known_first") != col("place"), F.hash("place")).otherwise(
        F.hash("low")
    )
    return (
        lines.join(
            broadcast_if_small(hot_keys, n_lines // MAX_COPIES_PER_JOIN_KEY),
            join_keys,
            "left",
        )
        .withColumn("salt", salt)
        .join(
            duplicates.withColumn("salt", F.hash("low")), [*join_keys, "salt"], "left"
        )
        .withColumn("first", coalesce("first", "known_first"))
    )


def _distinct_lines(
    docs: DataFrame, lines: DataFrame, minhash: MinHash, checkpoints: CheckpointManager
) -> DataFrame:
    """Return the first ``place``, ``n_copies``, ``bands`` and ``sketch`` of each distinct line."""
    distinct = lines.filter(~col("is_repeat"))
    banded = distinct.filter(~col("inconclusive")).select(
        "place", "n_copies", "bands", "sketch"
    )
    inconclusive = distinct.filter("inconclusive").select("place", "n_copies")
    if n_inconclusive := inconclusive.count():
        line_texts = _with_line_text(docs, inconclusive, n_inconclusive).select(
            "place.*", "n_copies", "line"
        )
        rehashed = minhash.band_keys(
            line_texts, [*_POSITION_FIELDS, "n_copies"], reject_early=False
        )
        rehashed = rehashed.withColumn("place", struct(*_POSITION_FIELDS)).select(
            banded.columns
        )
        banded = banded.union(checkpoints.store(rehashed))
    return banded


def _with_line_text(
    docs: DataFrame, positions: DataFrame, n_positions: int
) -> DataFrame:
    """Add the ``line`` text for each ``place``, splitting only the referenced documents."""
    positions_by_doc = positions.groupBy(_document_key_from_position("place")).agg(
        collect_list(struct(*positions.columns)).alias("wanted")
    )
    texts = docs.select(document_key().alias("document"), "text")
    matched_docs = join_with_prefilter(texts, positions_by_doc, "document", n_positions)
    return (
        select_before_explode(
            matched_docs, "wanted", split("text", "\n").alias("lines")
        )
        .select("lines", inline("wanted"))
        .select(*positions.columns, col("lines")[col("place.line_no")].alias("line"))
        .distinct()
    )


def _find_candidate_pairs(
    lines: DataFrame, minhash: MinHash, checkpoints: CheckpointManager
) -> tuple[DataFrame, int]:
    """Return the (``place``, ``leader``) pairs that share an LSH bucket, plus the pair count.

    A bucket's leader is its most frequent line, since the others are likely variants of it. A line
    is dropped from a small bucket if its sketch rules out every other line in that bucket.
    ``buckets`` is a bitmask of the buckets the pair shares.
    """
    banded = lines.select(
        "place", "n_copies", "sketch", explode("bands").alias("bucket")
    )
    bucket_size = col("count")
    shared_buckets, n_shared = checkpoints.counted(
        banded.groupBy("bucket").count().filter(bucket_size > 1)
    )
    members, n_members = checkpoints.counted(
        join_with_prefilter(banded, shared_buckets, "bucket", n_shared)
    )
    small_bucket_sketch = when(bucket_size <= _SMALL_BUCKET_LINES, col("sketch"))
    leaders = members.groupBy("bucket").agg(
        F.min(struct(-col("n_copies"), "place"))["place"].alias("leader"),
        collect_list(small_bucket_sketch).alias("sketches"),
    )
    dissimilar = F.filter(
        "sketches", lambda other: ~minhash.may_be_similar(col("sketch"), other)
    )
    pairs, n_pairs = checkpoints.counted(
        salted_join(members, leaders, "bucket", "place", n_members)
        .filter(
            (col("place") != col("leader")) & (F.size(dissimilar) < bucket_size - 1)
        )
        .groupBy("place", "leader", "sketch")
        .agg(expr("bit_or(shiftleft(1L, int(bucket & 63))) AS buckets"))
    )
    checkpoints.release(shared_buckets, members)
    return pairs, n_pairs


def _verify_candidate_pairs(
    docs: DataFrame,
    pairs: DataFrame,
    n_pairs: int,
    minhash: MinHash,
    checkpoints: CheckpointManager,
) -> DataFrame:
    """Add both lines' text to each candidate pair and flag matches as ``is_linked``.

    ``n_differing`` is the size of the symmetric difference of their shingle sets.
    """
    positions = pairs.select(
        explode(array("place", "leader")).alias("place")
    ).distinct()
    line_texts = checkpoints.store(_with_line_text(docs, positions, 2 * n_pairs))
    leader_texts = line_texts.toDF("leader", "leader_line")
    paired = salted_join(
        pairs.join(line_texts, "place"), leader_texts, "leader", "place", n_pairs
    )
    compared = minhash.compared(paired, "line", "leader_line")
    size = col("size")
    n_added = F.size("added")
    n_missing = F.size("missing")
    groups = compared.select(
        *paired.columns,
        (n_added + n_missing).alias("n_differing"),
        minhash.is_similar(2 * size - n_added + n_missing, n_added + n_missing).alias(
            "is_linked"
        ),
    )
    groups = checkpoints.store(groups)
    checkpoints.release(pairs, line_texts)
    return groups


def _find_cross_component_edges(
    groups: DataFrame,
    n_pairs: int,
    roots: DataFrame,
    pass_size: float,
    minhash: MinHash,
    checkpoints: CheckpointManager,
) -> DataFrame:
    """Find edges between different connected components within each candidate group.

    Each block of lines outside the largest component is compared with every block in its group.
    This replicates the lines of a large group many times, so the work runs in passes of about
    ``pass_size`` replicated rows, each freed before the next.
    """
    members, n_members = checkpoints.counted(_assign_blocks(groups, n_pairs, roots))
    (n_replicas,) = members.agg(zeroifnull(F.sum("n_meetings"))).first()
    n_passes = max(math.ceil(n_replicas / pass_size), 1)
    members = groups.join(broadcast_if_small(members, n_members), ["leader", "place"])
    if n_passes > 1:
        members = checkpoints.store(members)
        checkpoints.release(groups)
    replicas = (
        members.withColumn("met", explode(sequence(lit(0), col("n_meetings") - 1)))
        .withColumn("low_block", least("block", "met"))
        .withColumn("high_block", greatest("block", "met"))
    )
    pass_id = pmod(xxhash64("leader", "low_block", "high_block"), lit(n_passes))
    passes = (
        _find_edges_between_blocks(replicas.filter(pass_id == i), minhash)
        for i in range(n_passes)
    )
    return reduce(DataFrame.union, map(checkpoints.store, passes))


def _assign_blocks(groups: DataFrame, n_pairs: int, roots: DataFrame) -> DataFrame:
    """Assign a ``root`` and ``block`` to each line in a group that spans several components.

    ``is_outsider`` flags lines outside the largest component, whose blocks are numbered first. Each
    line is compared with the first ``n_meetings`` blocks. A small group forms a single block.
    """
    weight = greatest(col("n_differing") / _SHINGLES_PER_BLOCK_LINE, lit(1))
    members = groups.join(roots.toDF("place", "root"), "place", "left").select(
        "leader",
        "place",
        coalesce("root", "place").alias("root"),
        floor(weight).alias("load"),
    )

    def count_blocks(n_lines: Column, weight: Column) -> Column:
        n_base_blocks = weight / LINES_PER_BLOCK
        n_required = greatest(sqrt(n_base_blocks), n_base_blocks / _MAX_BLOCK_GROWTH)
        return least(ceil(n_required), n_lines)

    largest = F.max(struct("n_lines", "root", "load"))
    n_lines, weight = F.sum("n_lines"), F.sum("load")
    n_inner = when(
        weight > LINES_PER_BLOCK, count_blocks(largest["n_lines"], largest["load"])
    ).otherwise(0)
    multi_component_groups = (
        members.groupBy("leader", "root")
        .agg(count("*").alias("n_lines"), weight.alias("load"))
        .groupBy("leader")
        .agg(
            largest["root"].alias("largest"),
            count_blocks(n_lines - largest["n_lines"], weight - largest["load"]).alias(
                "n_outer"
            ),
            n_inner.alias("n_inner"),
            (n_lines > _SMALL_BUCKET_LINES).alias("is_crowd"),
            count("*").alias("n_components"),
        )
        .filter(col("n_components") > 1)
    )
    is_outsider = col("root") != col("largest")
    position_hash = xxhash64("place")
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    inner_block = when(
        ~is_outsider & (n_inner > 0), n_outer + pmod(position_hash, n_inner)
    )
    return salted_join(
        members, multi_component_groups, "leader", "place", n_pairs, "inner"
    ).select(
        "leader",
        "place",
        "root",
        "is_crowd",
        is_outsider.alias("is_outsider"),
        inner_block.otherwise(pmod(position_hash, n_outer)).alias("block"),
        when(is_outsider, n_outer + n_inner).otherwise(n_outer).alias("n_meetings"),
    )


def _find_edges_between_blocks(replicas: DataFrame, minhash: MinHash) -> DataFrame:
    """Match ``is_outsider`` lines in ``low_block`` against ``high_block`` and return root pairs.

    Two lines differ in the shingles where exactly one of them differs from the leader, so exact
    similarity can be computed from their small diffs against the leader alone.
    """
    block_pair_keys = ["leader", "low_block", "high_block"]
    compared = minhash.compared(
        replicas.repartition(*block_pair_keys), "line", "leader_line"
    )
    parities = when(col("is_crowd"), _parity_sketch("difference")).alias("parities")
    member = struct(
        "root", "is_outsider", "sketch", "buckets", "size", "difference", parities
    )
    is_low = col("is_outsider") & (col("block") == col("low_block"))
    is_high = col("block") == col("high_block")
    block_pairs = (
        compared.withColumn("difference", concat("added", "missing"))
        .withColumn("member", member)
        .groupBy(*block_pair_keys)
        .agg(
            collect_list(when(is_low, col("member"))).alias("outsiders"),
            collect_list(when(is_high, col("member"))).alias("others"),
        )
    )

    def is_edge(left: Column, right: Column) -> Column:
        total_size = left["size"] + right["size"]
        n_left = F.size(left["difference"])
        n_right = F.size(right["difference"])
        n_common = F.size(array_intersect(left["difference"], right["difference"]))
        parity_diffs = (
            left["parities"][i].bitwiseXOR(right["parities"][i])
            for i in range(_PARITY_WORDS)
        )
        is_compared_once = (col("low_block") != col("high_block")) | ~right[
            "is_outsider"
        ]
        return (
            (left["buckets"].bitwiseAND(right["buckets"]) != 0)
            & (is_compared_once | (right["root"] < left["root"]))
            & minhash.is_similar(total_size, F.abs(n_left - n_right))
            & minhash.may_be_similar(left["sketch"], right["sketch"])
            & minhash.is_similar(
                total_size, coalesce(sum(map(bit_count, parity_diffs)), lit(0))
            )
            & (right["root"] != left["root"])
            & minhash.is_similar(total_size, n_left + n_right - 2 * n_common)
        )

    def find_linked_roots(left: Column) -> Column:
        linked = F.filter("others", lambda right: is_edge(left, right))["root"]
        return struct(
            left["root"].alias("root"), array_distinct(linked).alias("linked")
        )

    adjacency_lists = block_pairs.select(
        inline(transform("outsiders", find_linked_roots))
    )
    return adjacency_lists.select("root", explode("linked").alias("other_root"))


def _parity_sketch(hashes_column: str) -> Column:
    """Build a bit vector of 64-bit words in which each hash flips one bit.

    The Hamming distance of two sketches is a lower bound on their sets' symmetric difference size.
    """

    def build_word(i: int) -> Column:
        word_hashes = f"filter({hashes_column}, hash -> ((hash >> 6) & {_PARITY_WORDS - 1}) = {i})"
        return expr(
            f"aggregate({word_hashes}, 0L, (bits, hash) -> bits ^ (1L << int(hash & 63)))"
        )

    return array(*map(build_word, range(_PARITY_WORDS)))


def _remove_lines(
    docs: DataFrame, removed: DataFrame, removed_column: str | None
) -> DataFrame:
    """Drop the lines whose numbers are listed in ``removed`` from each document."""
    has_removals = col("removed").isNotNull()
    lines = col("lines")
    retained_indices = array_except(sequence(lit(0), F.size(lines) - 1), "removed")
    new_text = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
    row = col("row").withField(
        "text", when(has_removals, new_text).otherwise(col("row.text"))
    )
    if removed_column:
        row = row.withField(
            removed_column, zeroifnull(array_size("removed")).cast("long")
        )
    # For the broadcast size estimate, count eight line numbers as one narrow row.
    (n_rows,) = removed.agg(zeroifnull(F.sum(1 + F.size("removed") / 8))).first()
    joined = (
        key_by_document(docs)
        .join(broadcast_if_small(removed, n_rows), "document", "left")
        .withColumn("lines", when(has_removals, split("row.text", "\n")))
    )
    return select_before_explode(joined, row.alias("row")).select("row.*")
