"""Stratified sampling with exact counts per label, for class balancing and the train/test split.

Every row gets a seeded 64-bit hash of its ``window_id``; the hash is one-to-one, so there are no
collisions. A label's sample consists of its rows with the lowest hashes, so it is defined by one
cutoff per label. Cutoffs are computed from histograms of the hashes, so input rows are never
shuffled or sorted, and applying a sample, in this job or a later one, is just a filter.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftright, when, xxhash64

from stridemill.errors import InvalidInputError

Counts = dict[int, int]

# Each pass returns at most 2**HISTOGRAM_BITS counts per label.
HISTOGRAM_BITS = 12


@dataclass(frozen=True)
class StratifiedSample:
    """A sample of ``quotas`` out of ``sizes`` rows per label, defined by inclusive hash cutoffs."""

    salt: str
    sizes: Counts
    quotas: Counts
    cutoffs: Counts

    def is_chosen(self) -> Column:
        """Return a condition that is true for sampled rows and false for all others."""
        return coalesce(
            _sampling_hash(self.salt) <= lookup_by_label(self.cutoffs), lit(False)
        )

    @property
    def left_over(self) -> Counts:
        """Number of unsampled rows per label."""
        return {label: size - self.quotas[label] for label, size in self.sizes.items()}

    @property
    def n_chosen(self) -> int:
        """Total number of sampled rows."""
        return sum(self.quotas.values())

    @property
    def n_left_over(self) -> int:
        """Total number of unsampled rows."""
        return sum(self.left_over.values())

    def to_json(self) -> dict[str, Any]:
        """Return the sample definition as a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_json(cls, payload: Mapping[str, Any]) -> StratifiedSample:
        """Deserialize a sample definition saved by an earlier job."""
        per_label_fields = {
            name: {int(label): value for label, value in payload[name].items()}
            for name in ("sizes", "quotas", "cutoffs")
        }
        return cls(payload["salt"], **per_label_fields)


def lookup_by_label(values: Mapping[int, int]) -> Column:
    """Map each row's label to its value as a bigint; null for unmapped labels."""
    cases = [when(col("label") == label, value) for label, value in values.items()]
    return coalesce(*cases, lit(None).cast("long"))


def label_counts(df: DataFrame, labels: Sequence[int]) -> Counts:
    """Count the rows for each of ``labels`` present in ``df``, in ascending label order."""
    counts = df.filter(col("label").isin(*labels)).groupBy("label").count()
    return dict(sorted(counts.collect()))


def balanced_quotas(sizes: Counts) -> Counts:
    """Return a quota per label equal to the size of the minority class."""
    return dict.fromkeys(sizes, min(sizes.values(), default=0))


def compute_test_size(n_rows: int, test_fraction: float) -> int:
    """Return the number of test rows, computed with exact arithmetic and rounded up."""
    return math.ceil(n_rows * Fraction(str(test_fraction)))


def proportional_quotas(sizes: Counts, sample_size: int) -> Counts:
    """Allocate ``sample_size`` rows to labels by largest remainder; ties go to the lower label."""
    n_rows = sum(sizes.values())
    quotas = {label: size * sample_size // n_rows for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(sizes[label] * sample_size % n_rows), label)
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def train_quotas(sizes: Counts, test_fraction: float) -> Counts:
    """Return the number of training rows per label for a stratified split."""
    n_rows = sum(sizes.values())
    return proportional_quotas(sizes, n_rows - compute_test_size(n_rows, test_fraction))


def require_two_labels(sizes: Counts) -> None:
    """Raise ``InvalidInputError`` if fewer than two labels are present."""
    if len(sizes) < 2:
        raise InvalidInputError(
            f"two or more selected labels are needed, found {sorted(sizes)}"
        )


def undersample(df: DataFrame, labels: Sequence[int], seed: int) -> StratifiedSample:
    """Undersample each label to the size of the smallest class present."""
    return sample_by_label(df, labels, balanced_quotas, f"balance:{seed}")


def sample_train_rows(
    df: DataFrame, labels: Sequence[int], test_fraction: float, seed: int
) -> StratifiedSample:
    """Compute a stratified split: sampled rows form the training set, the rest the test set."""
    return sample_by_label(
        df, labels, lambda sizes: train_quotas(sizes, test_fraction), f"split:{seed}"
    )


def subset_name(split: StratifiedSample) -> Column:
    """Return a ``subset`` column marking each row as ``train`` or ``test``."""
    return when(split.is_chosen(), "train").otherwise("test").alias("subset")


def sample_by_label(
    df: DataFrame,
    labels: Sequence[int],
    compute_quotas: Callable[[Counts], Counts],
    salt: str,
) -> StratifiedSample:
    """Sample ``compute_quotas(label sizes)`` rows per label, uniformly and without replacement.

    The first pass buckets the hashes by their leading bits. Each later pass refines only the
    bucket containing a label's cutoff, until buckets hold individual hashes. This takes two
    passes for up to 16 million rows per label, and three for up to 68 billion.
    """
    selected_df = df.filter(col("label").isin(*labels))
    hashes = selected_df.select("label", _sampling_hash(salt).alias("ticket"))
    shift = 64 - HISTOGRAM_BITS
    histograms = _collect_histograms(hashes, shift)
    sizes = {label: sum(histograms[label].values()) for label in sorted(histograms)}
    quotas = compute_quotas(sizes)

    target_ranks = {label: quota for label, quota in quotas.items() if quota}
    buckets: Counts = {}
    while target_ranks:
        for label, rank in target_ranks.items():
            buckets[label], target_ranks[label] = _find_rank_bucket(
                histograms[label], rank
            )
        if shift == 0:
            break
        candidate_hashes = hashes.filter(
            shiftright("ticket", shift) == lookup_by_label(buckets)
        )
        max_bucket_size = max(
            histograms[label][bucket] for label, bucket in buckets.items()
        )
        shift = (
            0
            if max_bucket_size <= 2**HISTOGRAM_BITS
            else max(shift - HISTOGRAM_BITS, 0)
        )
        histograms = _collect_histograms(candidate_hashes, shift)
    return StratifiedSample(salt, sizes, quotas, cutoffs=buckets)


def _sampling_hash(salt: str) -> Column:
    return xxhash64(lit(salt), col("window_id"))


def _collect_histograms(hashes: DataFrame, shift: int) -> dict[int, Counts]:
    counts = hashes.groupBy("label", shiftright("ticket", shift)).count()
    histograms: dict[int, Counts] = defaultdict(dict)
    for label, bucket, count in counts.collect():
        histograms[label][bucket] = count
    return histograms


def _find_rank_bucket(histogram: Counts, rank: int) -> tuple[int, int]:
    """Return the bucket containing the hash at one-based ``rank``, and its rank in that bucket."""
    for bucket in sorted(histogram):
        if rank <= histogram[bucket]:
            return bucket, rank
        rank -= histogram[bucket]
    raise InvalidInputError(
        "a label has fewer rows than its quota; did the input change?"
    )
