"""Character shingles of lines and their MinHash band keys, in built-in functions only."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_min,
    bit_count,
    coalesce,
    col,
    encode,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

SKETCHED_BINS = 32

_HASH_RING_SIZE = 1 << 32
_BYTES_PER_CHARACTER = 4
_HASHES_PER_BIN = 2.5


@dataclass(frozen=True)
class MinHash:
    """What makes two lines near copies, and how they are found.

    Two lines whose shingle sets have Jaccard similarity ``s`` share a band with a probability of
    about ``1 - (1 - s ** band_size) ** n_bands``: by default 99.7% at 0.8 and 99.95% at 0.85.
    Unrelated lines meet more often as a corpus grows. Beyond some ten million lines, 11 bands of 4,
    then 15 of 5 and 19 of 6, have the same recall and cost less in all.
    """

    threshold: float = 0.8
    shingle_length: int = 8
    n_bands: int = 8
    band_size: int = 3

    @property
    def n_bins(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.band_size

    @property
    def borrowing_distances(self) -> list[int]:
        """How far ahead an empty bin looks for a hash, in a scrambled order.

        Borrowing from the next bin would make a short line's bands so alike that all fail together.
        """
        return random.Random(0).sample(range(1, self.n_bins), self.n_bins - 1)

    def compared(self, pairs: DataFrame, one: str, other: str) -> DataFrame:
        """Add the ``size`` of one line's shingle set, and what it has ``added`` and ``missing``."""
        return (
            pairs.withColumn("own", array_distinct(self._shingles(one)))
            .withColumn("theirs", self._shingles(other))
            .select(
                *pairs.columns,
                size("own").cast("long").alias("size"),
                array_except("own", "theirs").alias("added"),
                array_except("theirs", "own").alias("missing"),
            )
        )

    def _shingles(self, line: str) -> Column:
        """The 64-bit hashes of a line's shingles, repeats included; a short line is one shingle."""

        def hashes(characters: Column) -> Column:
            return transform(
                self._starts(characters), lambda at: self._hash(characters, at)
            )

        # Bound to a lambda variable, the line is encoded once rather than once per shingle.
        return transform(array(_encode_fixed_width(line)), hashes)[0]

    def is_similar(self, sum_of_sizes: Column, n_differing: Column) -> Column:
        """Whether two sets reach the threshold, given the size of their symmetric difference."""
        return (
            n_differing
            <= sum_of_sizes * ((1 - self.threshold) / (1 + self.threshold)) + 1e-6
        )

    def may_be_similar(self, one: Column, other: Column) -> Column:
        """False if the sketches of two lines show that they share a band by chance.

        That takes four standard deviations more differences than lines at the threshold have.
        """
        n_bins = min(self.n_bins, SKETCHED_BINS)
        share = 0.75 * (1 - self.threshold)
        limit = math.ceil(n_bins * share + 4 * math.sqrt(n_bins * share * (1 - share)))
        bits = one.bitwiseXOR(other)
        differing = bits.bitwiseOR(shiftrightunsigned(bits, 1)).bitwiseAND(
            0x5555555555555555
        )
        return coalesce(bit_count(differing) <= limit, lit(True))

    def band_keys(
        self, lines: DataFrame, keys: Sequence[str], reject_early: bool
    ) -> DataFrame:
        """The ``keys`` of each line with its ``bands``, ``sketch`` and an ``inconclusive`` mark.

        This is one-permutation MinHash. Every shingle is hashed once onto a ring of equal bins, and
        a signature holds the lowest hash of each bin; empty bins borrow from others. The sketch
        keeps two bits of each, unless many bins are empty.

        In a long line that hash lies near the bin's start, so ``reject_early`` discards the far
        ones before the costly aggregation. A line that repeats itself has fewer distinct shingles
        than its length suggests and is left with many empty bins. It is marked as inconclusive, to
        be hashed again without early rejection.
        """
        n_bins = self.n_bins
        binned = (
            self._sifted_bins(lines, keys)
            if reject_early
            else self._whole_bins(lines, keys)
        )
        signatures = binned.withColumn("signature", self._densified(col("bins")))
        values = [col("signature")[no] for no in range(n_bins)]
        bands = [
            xxhash64(lit(no), *values[no :: self.n_bands]) for no in range(self.n_bands)
        ]
        sketched = range(min(n_bins, SKETCHED_BINS))
        bits = (
            f"shiftleft(shiftright(signature[{no}], 8) & 3, {2 * no})"
            for no in sketched
        )
        return signatures.select(
            *keys,
            array(*bands).alias("bands"),
            expr(f"if(is_sparse, NULL, {' | '.join(bits)}) AS sketch"),
            expr("is_sifted AND is_sparse AS inconclusive"),
        )

    def _sifted_bins(self, lines: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Each bin's lowest hash among those near its start, by aggregation."""
        n_bins = self.n_bins
        characters = col("characters")
        is_first = col("at") == 1
        near_share = (
            _HASHES_PER_BIN * n_bins * _BYTES_PER_CHARACTER / length(characters)
        )
        near = (near_share * _HASH_RING_SIZE).cast("long")
        encoded = lines.withColumn("characters", _encode_fixed_width("line"))
        # A hash's high half is its bin and its low half its offset there.
        spot = (
            self._hash(characters, col("at")).bitwiseAND(_HASH_RING_SIZE - 1) * n_bins
        )
        stays = (col("spot").bitwiseAND(_HASH_RING_SIZE - 1) < col("near")) | is_first
        hashes = (
            select_before_explode(encoded, *keys, "characters", near.alias("near"))
            .withColumn("at", explode(self._starts(characters)))
            .withColumn("spot", spot)
            # A filter here would compute every hash that passes it a second time.
            .withColumn("hash", explode(when(stays, array("spot"))))
            .withColumn("bin", shiftright("hash", 32))
            .withColumn("is_sifted", is_first & (col("near") < _HASH_RING_SIZE))
        )

        # With FILTER, a hash updates only its own bin's minimum.
        minima = [f"min(hash) FILTER (WHERE bin = {no})" for no in range(n_bins)]
        bins = array(*map(expr, minima))
        n_empty = " + ".join(f"int({minimum} IS NULL)" for minimum in minima)
        return hashes.groupBy(*keys).agg(
            bins.alias("bins"),
            expr(f"{n_empty} > {n_bins // 4} AS is_sparse"),
            expr("count(*) FILTER (WHERE is_sifted) > 0 AS is_sifted"),
        )

    def _whole_bins(self, lines: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Each bin's lowest hash among a line's distinct shingles, found inside its row."""
        spots = transform(
            array_distinct(self._shingles("line")),
            lambda shingle: shingle.bitwiseAND(_HASH_RING_SIZE - 1) * self.n_bins,
        )

        def lowest(no: Column) -> Column:
            return array_min(F.filter("spots", lambda spot: shiftright(spot, 32) == no))

        bins = transform(lit(list(range(self.n_bins))), lowest)
        n_empty = self.n_bins - size(array_compact("bins"))
        return (
            select_before_explode(lines, *keys, spots.alias("spots"))
            .select(*keys, bins.alias("bins"), lit(False).alias("is_sifted"))
            .withColumn("is_sparse", n_empty > self.n_bins // 4)
        )

    def _densified(self, bins: Column) -> Column:
        def filled(own: Column, no: Column) -> Column:
            lenders = (
                bins[(no + ahead) % self.n_bins] for ahead in self.borrowing_distances
            )
            return coalesce(own, *lenders)

        return transform(bins, filled)

    def _starts(self, characters: Column) -> Column:
        last = length(characters) - self.shingle_length * _BYTES_PER_CHARACTER + 1
        return sequence(lit(1), greatest(last, lit(1)), lit(_BYTES_PER_CHARACTER))

    def _hash(self, characters: Column, at: Column) -> Column:
        return xxhash64(
            substring(characters, at, self.shingle_length * _BYTES_PER_CHARACTER)
        )


def _encode_fixed_width(line: Column | str) -> Column:
    """A line at a fixed width per character, so that cutting a shingle takes constant time."""
    return encode(line, "UTF-32")


def select_before_explode(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """``select``, for columns that an ``explode`` will repeat.

    Generated code evaluates a plain projection again for every exploded row.
    """
    return rows.select(inline(array(struct(*columns))))
