"""SentencePiece encoding (Unigram Viterbi search) and decoding.

Each text is encoded as the piece sequence with the highest total log score. Scores come from the
model file, so a Unigram model produces the same ids as the ``sentencepiece`` library. A BPE model
stores negated merge ranks as scores; the resulting ids are valid for that model and decode to the
same text, but differ from those that BPE merging would produce.

Encoding and decoding both run in the scan stage and require no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from stridemill.errors import InvalidInputError
from stridemill.llm import ragged
from stridemill.llm.tables import text_or_empty
from stridemill.llm.trie import DoubleArrayTrie

# SentencePiece conventions: the space marker, the decoded text of an unknown id, and the penalty
# subtracted from the lowest piece score for an out-of-vocabulary character.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. ``surfaces`` maps each id to its decoded bytes.

    Markers are replaced with spaces at load time, instead of replacing spaces with markers during
    encoding. A literal marker in a text therefore falls back to bytes and survives a round trip.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    unknown_id: int
    prefix: str

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a ``.model`` file, which must have byte fallback and must not normalize text."""
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = list(range(processor.get_piece_size()))
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        prefix = " " if processor.normalize("a").startswith(SPACE_MARKER) else ""
        pieces = [
            piece.replace(SPACE_MARKER, " ") for piece in processor.id_to_piece(ids)
        ]

        probe = " A  Ａ\t"
        if processor.normalize(probe).replace(SPACE_MARKER, " ") != prefix + probe:
            raise InvalidInputError(
                f"{path} normalises texts, so they couldn't be decoded"
            )
        if not all(processor.is_byte(byte_ids)):
            raise InvalidInputError(f"{path} has no byte fallback")
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise InvalidInputError(f"{path} has pieces that span words")

        special = {piece_id: b"" for piece_id in ids if processor.is_control(piece_id)}
        special |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        special[processor.unk_id()] = UNKNOWN_TEXT.encode()
        surfaces = [
            special.get(piece_id, pieces[piece_id].encode()) for piece_id in ids
        ]
        normal_ids = [i for i in ids if i not in special and not processor.is_unused(i)]

        scores = np.array(processor.get_score(ids))
        is_lead_byte = _character_lengths(np.arange(256)) > 0
        scores[byte_ids] = is_lead_byte * (scores[normal_ids].min() - FALLBACK_PENALTY)
        return cls(
            DoubleArrayTrie.build(
                {surfaces[piece_id]: piece_id for piece_id in normal_ids}
            ),
            scores,
            pa.array(surfaces, pa.large_binary()),
            np.array(byte_ids, np.int32),
            processor.unk_id(),
            prefix,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids. ``texts`` must not contain nulls."""
        prefixed = pc.utf8_replace_slice(texts, 0, 0, self.prefix)
        chunks, chunk_indices, text_offsets = ragged.distinct_chunks(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        ids, offsets = self._best_paths(*ragged.to_byte_buffer(chunks))
        lengths = np.diff(offsets)[chunk_indices]
        return pa.ListArray.from_arrays(
            ragged.lengths_to_offsets(lengths)[text_offsets],
            ids[ragged.concat_ranges(offsets[chunk_indices], lengths)],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, piece_offsets = ragged.to_byte_buffer(self.surfaces.take(ids))
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        texts = [
            data[start:stop]
            .tobytes()
            .decode(errors="replace")
            .removeprefix(self.prefix)
            for start, stop in pairwise(
                piece_offsets[ragged.lengths_to_offsets(lengths)]
            )
        ]
        return pa.array(texts, pa.string())

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the starts, ends and ids of all pieces found in the chunks, shortest first.

        Characters without a single-character piece fall back to byte pieces.
        """
        edges = list(self.trie.matches(data, np.repeat(offsets[1:], np.diff(offsets))))
        oov_lengths = _character_lengths(data)
        for starts, ends, _ in edges[:4]:
            oov_lengths[starts[oov_lengths[starts] == ends - starts]] = 0
        oov_starts = np.flatnonzero(oov_lengths)
        oov_positions = ragged.concat_ranges(
            oov_starts, oov_lengths[oov_starts]
        ).astype(np.int32)
        edges.insert(
            0, (oov_positions, oov_positions + 1, self.byte_ids[data[oov_positions]])
        )
        return [np.concatenate(column) for column in zip(*edges, strict=True)]

    def _best_paths(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Viterbi segmentation of each chunk as a ragged array of ids.

        Step ``k`` finds the best path through the first ``k`` bytes of every chunk. Ties at a
        position are broken in favor of the path with the longest last piece.
        """
        starts, ends, ids = self._lattice(data, offsets)
        local_starts = (
            np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        )[starts]
        steps = local_starts + ends - starts
        order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        # Position 0 is the shared start node of all chunks.
        sources = np.where(local_starts == 0, 0, starts)

        best_scores = np.full(len(data) + 1, -np.inf)
        best_scores[0] = 0
        last_edge = np.zeros(len(data) + 1, np.int64)
        for start, stop in pairwise(ragged.lengths_to_offsets(np.bincount(steps))):
            edges = order[start:stop]
            targets = ends[edges]
            totals = best_scores[sources[edges]] + self.scores[ids[edges]]
            np.maximum.at(best_scores, targets, totals)
            np.maximum.at(last_edge, targets, edges * (totals == best_scores[targets]))

        on_path = np.zeros(len(data) + 1, bool)
        positions = offsets[1:]
        while len(positions):
            on_path[positions] = True
            positions = sources[last_edge[positions]]
            positions = positions[positions > 0]
        piece_ends = np.flatnonzero(on_path)
        return ids[last_edge[piece_ends]], np.searchsorted(piece_ends, offsets, "right")


def _character_lengths(data: np.ndarray) -> np.ndarray:
    """Return the length of the UTF-8 character at each byte, or 0 for continuation bytes."""
    return np.repeat(np.int8([1, 0, 2, 3, 4]), [128, 64, 32, 16, 16])[data]


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode the text of each row as SentencePiece ids.

    Returns ``doc_id``, ``piece_ids``, ``n_pieces``, ``n_byte_pieces`` and ``round_trips``, which is
    true if the ids decode to the original text. Null or empty texts have no pieces, texts are never
    truncated, and no BOS or EOS id is added. Rows are processed independently of ``doc_id``, so
    duplicates are preserved and empty input yields empty output. Other columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_byte = np.isin(np.arange(len(model.scores)), model.byte_ids)
        for batch in batches:
            for row_slice in ragged.iter_slices(batch["text"]):
                doc_ids, texts = batch[row_slice].columns
                ids = model.encode(texts)
                offsets = ids.offsets.to_numpy().astype(np.int64)
                is_fallback = is_byte[ids.values.to_numpy()]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "piece_ids": ids,
                        "n_pieces": np.diff(offsets),
                        "n_byte_pieces": ragged.row_sums(
                            is_fallback, offsets, np.int64
                        ),
                        "round_trips": pc.equal(model.decode(ids), texts),
                    }
                )

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        encode_batches,
        "doc_id long, piece_ids array<int>, n_pieces long, n_byte_pieces long, round_trips boolean",
    )


def decode_piece_ids(piece_ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of piece id arrays to text. Null or empty arrays yield an empty string.

    Markers become spaces, and the leading space added during encoding is removed. Control ids are
    dropped, null and unknown ids become ``UNKNOWN_TEXT``, and invalid UTF-8 bytes become U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    return arrow_udf(decode, "string")(piece_ids)
