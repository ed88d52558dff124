"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Fingerprints are computed during the scan and deduplicated before the search, so a group of exact
duplicates costs no more to search than a single document.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_json, xxhash64

from stridemill.llm import ragged
from stridemill.llm.bk_trees import find_hamming_edges
from stridemill.llm.skew import salted_join
from stridemill.llm.steps import CheckpointManager
from stridemill.llm.tables import document_key, key_by_document, text_or_empty
from stridemill.llm.union_find import find_roots, with_component_minima


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: words per shingle, maximum Hamming distance for a match, and hash seed."""

    shingle_length: int = 3
    max_distance: int = 3
    seed: int = 42

    def fingerprint(self, text: bytes) -> int:
        """Compute the signed 64-bit fingerprint of a text.

        A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
        lowercased. A text with too few words forms a single shingle; one with no words returns 0.
        """
        words = text.lower().split()
        length = min(self.shingle_length, len(words))
        shifted_words = (words[i : i + len(words) - length + 1] for i in range(length))
        shingles = map(b" ".join, zip(*shifted_words, strict=True))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def cluster_near_duplicates(
    docs: DataFrame, simhash: SimHash | None = None
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and is null only
    if every id in the component is null. Null and empty texts have fingerprint 0 and are matched
    normally. Texts are never truncated. Duplicate rows are preserved, other columns are ignored,
    and empty input produces empty output.
    """
    return _find_components(docs, simhash or SimHash()).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash | None = None) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` component, preserving all columns.

    Keeps the row with the smallest ``doc_id`` (nulls last), breaking ties by text hash.
    """
    representatives = (
        _find_components(docs, simhash or SimHash())
        .filter("is_first")
        .select("document")
    )
    # Several rows can share a document key, possibly with different values in other columns.
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy("tie_break")
    )
    metadata_json = to_json(col("row").dropFields("text"))
    return (
        key_by_document(docs)
        .withColumn("tie_break", xxhash64(metadata_json))
        .withColumn("repeat_no", row_number)
        .filter(col("repeat_no") == 1)
        .join(representatives, "document", "left_semi")
        .select("row.*")
    )


def _find_components(docs: DataFrame, simhash: SimHash) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(simhash.fingerprint, texts.cast(pa.binary()).to_pylist()), pa.int64()
        )

    fingerprint = ragged.make_batched_text_udf(fingerprint_batch, "long")(
        text_or_empty()
    )
    with CheckpointManager() as checkpoints:
        doc_fingerprints, n_rows = checkpoints.counted(
            docs.select(
                "doc_id", document_key().alias("document"), fingerprint.alias("node")
            )
        )
        nodes, n_nodes = checkpoints.counted(
            doc_fingerprints.groupBy("node").agg(
                F.min("doc_id").alias("id"), F.min("document").alias("key")
            )
        )
        roots = find_roots(
            find_hamming_edges(nodes, n_nodes, simhash.max_distance, checkpoints),
            checkpoints,
        )
        components = with_component_minima(
            nodes, n_nodes, roots, component_id="id", first="key"
        )
        return checkpoints.result(
            salted_join(
                doc_fingerprints, components, "node", "document", n_rows
            ).select(
                "doc_id",
                "document",
                col("node").alias("fingerprint"),
                "component_id",
                (col("document") == col("first")).alias("is_first"),
            )
        )
