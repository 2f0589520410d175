"""N-best SentencePiece segmentation and decoding of full texts.

Texts are split into *words* between any two bytes that are never adjacent in a piece. A text's lattice is then the
concatenation of its word lattices, and each distinct word in a batch is scored once. The N best paths can deviate
from the best path only in the N - 1 words where deviating costs least, so the A* search visits only those words.
Alternative paths are stored as edits to the best path.

Unigram model scores are log-probabilities and are used directly. BPE model scores are merge ranks, which are
converted to log-probabilities using Zipf's law. The best BPE path is therefore the most likely segmentation over
the model's pieces: it decodes to the same text but may differ from the result of greedy merging.
"""

import math
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from farelens.functions.columns import column
from farelens.llm import arrays
from farelens.llm.frames import pack_columns, unpack_columns
from farelens.llm.piece_lattice import CHARACTER_BYTES, EdgeType, EdgeTypeIndex, Lattice

_BLANK = "▁"
_UNKNOWN_PENALTY = 10.0
# Bytes of word data per lattice, chosen so that the lattice fits in the CPU cache.
_LATTICE_BYTES = 1 << 14
_EDIT_TYPE = pa.struct(
    [("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))]
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT_TYPE))])
)
_RESULT_COLUMNS = ["ids", "score", "round_trip", "alternatives"]
_ENCODED_SCHEMA = """ids array<int>, score double, round_trip boolean,
    alternatives array<struct<score: double, edits: array<struct<at: int, length: int, ids: array<int>>>>>"""


def encode_pieces(docs: DataFrame, model_path: str, n_best: int = 4) -> DataFrame:
    """Add the `ids` and `score` of each text's best segmentation, and up to `n_best - 1` `alternatives`.

    The ids are decoded in the same pass, and `round_trip` indicates whether the result matches the text exactly.
    Alternatives are sorted best first, each with a `score` and `edits`; use `get_segmentation` to get their ids.
    Ties are broken deterministically, so duplicate rows get identical results. Null and empty texts have no ids,
    score 0 and no alternatives. Texts and words may be of any length. All rows and columns are preserved, except
    that result columns overwrite input columns with the same name.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    segmenter = Segmenter(Path(model_path).read_bytes())
    encoded = arrays.apply_text_udf(
        lambda texts: segmenter.encode(texts, n_best), _ENCODED_SCHEMA, 3 << 20
    )
    return unpack_columns(
        pack_columns(docs, encoded=encoded),
        **{name: f"encoded.{name}" for name in _RESULT_COLUMNS},
    )


def get_segmentation(rank: int) -> Column:
    """Return the ids of the segmentation at 1-based `rank` in `encode_pieces` output, or null if there is none."""
    if rank == 1:
        return F.col("ids")
    apply_edit_sql = "concat(slice(done, 1, edit.at), edit.ids, slice(done, edit.at + edit.length + 1, size(done)))"
    return F.expr(
        f"aggregate(reverse(get(alternatives, {rank - 2}).edits), ids, (done, edit) -> {apply_edit_sql})"
    )


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Every segmentation decodes to the model's normalised text, in which U+2581 always becomes a space. Control ids
    are dropped; unknown, null and out-of-range ids become the model's unknown marker; invalid bytes become U+FFFD.
    """
    decoder = Decoder(SentencePieceProcessor(model_file=model_path))

    def decode(id_lists: pa.Array) -> pa.Array:
        return decoder.decode(id_lists)

    return F.make_valid_utf8(F.arrow_udf(decode, "binary")(column(ids)).cast("string"))


class Decoder:
    """Decodes a SentencePiece model's token ids to bytes."""

    def __init__(self, model: SentencePieceProcessor):
        self._spellings = pa.array(
            [_piece_to_bytes(model, piece_id) for piece_id in range(len(model))],
            pa.large_binary(),
        )
        self._unknown = model.unk_id()
        self._has_dummy_blank = model.normalize("a").startswith(_BLANK)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        piece_ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        in_range = (piece_ids >= 0) & (piece_ids < len(self._spellings))
        data, piece_offsets = arrays.to_byte_buffers(
            self._spellings.take(np.where(in_range, piece_ids, self._unknown))
        )
        texts = arrays.from_byte_buffers(
            data,
            piece_offsets[
                arrays.lengths_to_offsets(
                    id_lists.value_lengths().fill_null(0).to_numpy()
                )
            ],
        )
        if self._has_dummy_blank:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return pc.if_else(id_lists.is_valid(), texts.cast(pa.binary()), None)


class Segmenter:
    """Indexes a model's lattice edge types and runs the N-best search over batches of texts."""

    def __init__(self, model_proto: bytes):
        model = self._model = SentencePieceProcessor(model_proto=model_proto)
        self._decoder = Decoder(model)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = [model.get_score(piece_id) for piece_id in normal_ids]
        if all(score.is_integer() for score in scores):
            harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = [
                -math.log(rank * harmonic_sum) for rank in range(1, len(scores) + 1)
            ]

        piece_bytes = [_piece_to_bytes(model, piece_id) for piece_id in normal_ids]
        self._parts_words = np.tile(CHARACTER_BYTES > 0, 256)
        self._parts_words[
            [a << 8 | b for piece in piece_bytes for a, b in pairwise(piece)]
        ] = False
        edge_types = {
            piece: EdgeType(len(piece), *entry)
            for piece, *entry in zip(piece_bytes, normal_ids, scores)
        }
        fallback_score = min(scores) - _UNKNOWN_PENALTY
        if model.is_byte(model.piece_to_id("<0x00>")):
            fallbacks = [
                EdgeType(1, model.piece_to_id(f"<0x{byte:02X}>"), fallback_score)
                for byte in range(256)
            ]
        else:
            fallbacks = [
                EdgeType(length, model.unk_id(), fallback_score)
                for length in CHARACTER_BYTES
            ]
        self._kinds = EdgeTypeIndex(edge_types, fallbacks)

    def encode(self, texts: pa.Array, n_best: int) -> pa.StructArray:
        normalised = [
            self._model.normalize(text).replace(_BLANK, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = arrays.to_byte_buffers(pa.array(normalised, pa.large_string()))
        word_starts = (
            np.flatnonzero(
                self._parts_words[data[:-1].astype(np.uint16) << 8 | data[1:]]
            )
            + 1
        )
        words, word_ids, text_offsets = arrays.deduplicate_chunks(
            data, offsets, word_starts
        )
        ids, word_scores, regrets = self._best_paths(words)
        lengths = ids.value_lengths().to_numpy()

        scores, ambiguous_words, token_starts = [], [], []
        for text_words in np.split(word_ids, text_offsets[1:-1]):
            positions = _pop_smallest_indices(regrets.take(text_words), n_best - 1)
            scores.append(float(word_scores.take(text_words).sum()))
            ambiguous_words.append(text_words[positions].tolist())
            token_starts.append(
                (
                    lengths.take(text_words).cumsum()[positions]
                    - lengths[text_words[positions]]
                ).tolist()
            )

        alternatives = [
            [
                (score - loss, [(starts[position], *edit) for position, *edit in edits])
                for loss, edits in alt_paths
            ]
            for score, starts, alt_paths in zip(
                scores, token_starts, self._runners_up(words, ambiguous_words, n_best)
            )
        ]
        best_ids = arrays.reassemble_chunks(ids, word_ids, text_offsets)
        round_trip = pc.equal(self._decoder.decode(best_ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays(
            [best_ids, scores, round_trip, pa.array(alternatives, _ALTERNATIVES_TYPE)],
            _RESULT_COLUMNS,
        )

    def _best_paths(
        self, words: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        slices = list(arrays.slice_texts(words, _LATTICE_BYTES, bytes_per_row=0)) or [
            slice(0)
        ]
        lattices = (Lattice(words[part], self._kinds) for part in slices)
        ids, scores, regrets = zip(
            *((lattice.ids, lattice.scores, lattice.regrets) for lattice in lattices)
        )
        return pa.concat_arrays(ids), np.concatenate(scores), np.concatenate(regrets)

    def _runners_up(
        self, words: pa.Array, ambiguous_words: list[list[int]], n_best: int
    ) -> list[list[tuple[float, list]]]:
        """Return the score loss and per-word edits of paths ranked 2 to N over each text's ambiguous words."""
        lattice_index = {
            word: i
            for i, word in enumerate(
                {word for text_words in ambiguous_words for word in text_words}
            )
        }
        lattice = Lattice(
            words.take(np.array(list(lattice_index), np.int64)), self._kinds
        )

        @cache
        def search(*word_ids: int) -> list[tuple[float, list]]:
            (_, best_path), *alt_paths = lattice.search(
                [lattice_index[word] for word in word_ids], n_best
            )
            return [
                (
                    loss,
                    [
                        (position, len(old), new)
                        for position, (old, new) in enumerate(zip(best_path, path))
                        if new != old
                    ],
                )
                for loss, path in alt_paths
            ]

        return [
            search(*text_words) if text_words else [] for text_words in ambiguous_words
        ]


def _pop_smallest_indices(values: np.ndarray, count: int) -> list[int]:
    """Return sorted indices of the smallest finite values (earliest on ties), setting those values to inf in place."""
    indices = []
    while (
        len(indices) < min(count, len(values))
        and values[index := values.argmin()] < np.inf
    ):
        indices.append(index)
        values[index] = np.inf
    return sorted(indices)


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    if model.is_byte(piece_id):
        return bytes.fromhex(model.id_to_piece(piece_id)[3:5])
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return model.id_to_piece(piece_id).replace(_BLANK, " ").encode()
