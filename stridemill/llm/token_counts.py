"""Byte-level BPE token counting with vectorized, rank-ordered merges.

The distinct pre-tokens of a batch are stored in one ragged array of symbols. Each iteration merges
the lowest-ranked pair of every pre-token and drops pre-tokens with no mergeable pairs. The final
symbols are the tokens. Counting runs in the scan stage and requires no shuffle.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from stridemill.errors import InvalidInputError
from stridemill.llm import ragged
from stridemill.llm.tables import text_or_empty

# Byte-level BPE pre-tokenization regex, templated on the letter, number and whitespace classes.
_PRE_TOKEN_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^{S}{L}{N}]+|{S}+(?![^{S}])|{S}+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# Bytes that a byte-level vocabulary maps to the character with the same code point.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer. ``pair_keys`` is sorted, and ``merged`` is indexed by rank."""

    pre_token: regex.Pattern
    added_token: regex.Pattern
    byte_symbols: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        """Load a ``tokenizers`` JSON file, rejecting anything but plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise InvalidInputError(f"{path} is not a plain byte-level BPE tokenizer")
        vocabulary = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        keys = np.array(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64
        )
        ranks = np.argsort(keys)
        unprintable = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        byte_chars = [
            chr(256 + unprintable.index(b) if b in unprintable else b)
            for b in range(256)
        ]
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        classes = {
            name: _to_tokenizers_char_class(pattern)
            for name, pattern in _CHARACTER_CLASSES.items()
        }
        return cls(
            regex.compile(_PRE_TOKEN_PATTERN.format(**classes), regex.VERSION1),
            regex.compile(
                "|".join(map(regex.escape, reversed(added_tokens))) or "(?!)"
            ),
            np.array([vocabulary[char] for char in byte_chars], np.int32),
            np.append(keys[ranks], np.iinfo(np.int64).max),
            np.append(ranks, _NO_RANK).astype(np.int32),
            np.array([vocabulary[a + b] for a, b in merges], np.int32),
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        chunks, chunk_indices, text_offsets = ragged.distinct_chunks(texts)
        pre_tokens, n_added = [], []
        for chunk in chunks.cast(pa.string()).to_pylist():
            segment, *remaining_segments = self.added_token.split(chunk)
            pre_tokens.append(self.pre_token.findall(segment))
            for segment in remaining_segments:
                pre_tokens[-1] += self.pre_token.findall(segment)
            n_added.append(len(remaining_segments))
        chunk_pre_tokens = pa.array(pre_tokens, pa.list_(pa.string()))
        encoded = chunk_pre_tokens.values.dictionary_encode()
        n_symbols = self._surviving_symbols(*ragged.to_byte_buffer(encoded.dictionary))
        n_tokens = np.array(n_added, np.int64) + ragged.row_sums(
            n_symbols[encoded.indices.to_numpy()], chunk_pre_tokens.offsets.to_numpy()
        )
        return pa.array(ragged.row_sums(n_tokens[chunk_indices], text_offsets))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_RANK
        )

    def _surviving_symbols(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the symbol count of each non-empty byte sequence after applying all merges."""
        symbols = self.byte_symbols[data]
        lengths = np.diff(offsets)
        counts = lengths.copy()
        active = np.arange(len(lengths))
        # ranks[i] is the merge rank of symbols i and i + 1; only stale ranks are recomputed.
        ranks = np.empty(len(symbols), np.int32)
        stale = np.arange(len(symbols))
        while len(active):
            offsets = ragged.lengths_to_offsets(lengths)
            ranks[stale] = self._rank(
                symbols[stale], symbols.take(stale + 1, mode="clip")
            )
            ranks[offsets[1:] - 1] = _NO_RANK
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_merging = min_ranks < _NO_RANK
            target_ranks = np.repeat(np.where(is_merging, min_ranks, -1), lengths)
            merge_starts = _drop_overlapping_merges(
                np.flatnonzero(ranks == target_ranks)
            )

            symbols[merge_starts] = self.merged[ranks[merge_starts]]
            ranks[merge_starts] = ranks[merge_starts - 1] = -1
            keep_mask = np.repeat(is_merging, lengths)
            keep_mask[merge_starts + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            stale = np.flatnonzero(ranks < 0)
            counts[active] -= np.diff(np.searchsorted(merge_starts, offsets))
            active = active[is_merging]
            lengths = counts[active]
        return counts


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so ``aaa`` merges to ``aa``, ``a``."""
    run_starts = np.maximum.accumulate(positions * (np.diff(positions, prepend=-2) > 1))
    return positions[(positions - run_starts) & 1 == 0]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, options))
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


def _to_tokenizers_char_class(character_class: str) -> str:
    """Restrict a ``regex`` character class to the characters that ``tokenizers`` also matches.

    The two libraries may use different Unicode versions and disagree on newly added characters.
    """
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    members = regex.sub(
        f"[^{character_class}]+", "", code_points.tobytes().decode("utf-32-le")
    )
    normalizer = tokenizers.normalizers.Replace(
        tokenizers.Regex(f"{character_class}+"), ""
    )
    excluded = np.frombuffer(
        normalizer.normalize_str(members).encode("utf-32-le"), "<u4"
    )
    if not len(excluded):
        return f"[{character_class}]"
    runs = np.split(excluded, np.flatnonzero(np.diff(excluded) > 1) + 1)
    ranges = "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)
    return (
        f"[{character_class}--[\\U{excluded[0]:08x}-\\U{excluded[-1]:08x}&&[{ranges}]]]"
    )


def count_tokens(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row.

    Counts match the ``tokenizers`` library without BOS or EOS tokens; each occurrence of an added
    token counts as one. Null or empty texts have zero tokens, and texts are never truncated. Rows
    are processed independently of ``doc_id``, so duplicates are preserved and empty input yields
    empty output. Other columns are ignored.
    """
    return docs.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        ragged.make_batched_text_udf(tokenizer.count, "long")(text_or_empty()).alias(
            "n_tokens"
        ),
    )
