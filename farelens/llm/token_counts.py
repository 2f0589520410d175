"""Count greedy longest-match WordPiece tokens in linear time without building them (LinMaxMatch; Song et al., 2021).

The vocabulary is a trie with one root for word-initial pieces and one for continuations. When a node has no child
for the next byte, its failure link points to the state greedy matching reaches after popping its longest matches,
and the number of popped tokens is precomputed. Matching never backtracks over the input.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from farelens.llm import arrays
from farelens.llm.frames import pack_columns, unpack_columns
from farelens.llm.trie import DEAD, Transitions, build_trie

CONTINUATION = "##"
_START, _INSIDE = 1, 2
_COUNT_COLUMNS = ["n_words", "n_tokens", "n_unknown"]


def add_token_counts(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` for each full text, overwriting input columns with those names.

    Words are split on ASCII whitespace, with no normalisation or length limit. Continuation pieces in `vocabulary`
    start with `##`. A word that greedy matching cannot fully tokenize counts as one unknown token. Null, empty
    and whitespace-only texts have counts of 0. All rows are preserved and counted independently.
    """
    counts = arrays.apply_text_udf(
        PieceCounter(vocabulary).count_texts,
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
        4 << 20,
    )
    return unpack_columns(
        pack_columns(docs, counts=counts),
        **{name: f"counts.{name}" for name in _COUNT_COLUMNS},
    )


def read_word_pieces(path: str) -> list[str]:
    """Load a WordPiece vocabulary from a text file (one piece per line) or convert it from a SentencePiece `.model`."""
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split("\n")
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in special_checks)
    ]
    initial_pieces = {
        piece.removeprefix("▁")
        for piece in pieces
        if piece.startswith("▁") or len(piece) == 1
    }
    continuation_pieces = {CONTINUATION + piece for piece in pieces}
    return sorted(
        piece
        for piece in initial_pieces | continuation_pieces
        if piece and "▁" not in piece
    )


class PieceCounter:
    """LinMaxMatch automaton that counts tokens for a WordPiece vocabulary."""

    def __init__(self, vocabulary: Iterable[str]):
        pieces = [piece for piece in vocabulary if piece]
        keys = [(_START, piece.encode()) for piece in pieces]
        keys += [
            (_INSIDE, piece[2:].encode())
            for piece in pieces
            if piece.startswith(CONTINUATION) and piece[2:]
        ]
        children, end_nodes = build_trie(keys, roots=2)
        terminal_nodes = set(end_nodes)

        failure = [DEAD] * len(children)
        pops = [0] * len(children)
        last_pops = [-1] * len(children)
        last_pops[_INSIDE] = 0
        queue = deque([_START, _INSIDE])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure[node], pops[node] = _INSIDE, 1
                else:
                    fallback, pops[node] = failure[parent], pops[parent]
                    while fallback != DEAD and byte not in children[fallback]:
                        fallback, pops[node] = (
                            failure[fallback],
                            pops[node] + pops[fallback],
                        )
                    failure[node] = children[fallback].get(byte, DEAD)
                if last_pops[failure[node]] >= 0:
                    last_pops[node] = pops[node] + last_pops[failure[node]]

        self._transitions = Transitions(children)
        self._failure = np.array(failure, np.int32)
        self._pops = np.array(pops, np.int32)
        # Number of pieces left to pop when a word ends at each node, or -1 if an unmatched suffix remains.
        self._last_pops = np.array(last_pops, np.int32)

    def count_words(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each word's piece count, or 0 for unknown words. Trie traversal is vectorised across words."""
        counts = np.zeros(len(starts), np.int32)
        word_idx = np.arange(len(starts))
        pos = starts
        popped = counts.copy()
        node = np.full_like(counts, _START)
        while len(word_idx):
            child = self._transitions.step(node, data[pos])
            no_match = child == DEAD
            popped = popped + self._pops[node] * no_match
            node = np.where(no_match, self._failure[node], child)
            pos = pos + ~no_match
            finished = (pos == ends) | (node == DEAD)
            if finished.any():
                remaining_pops = self._last_pops[node[finished]]
                counts[word_idx[finished]] = np.where(
                    remaining_pops < 0, 0, popped[finished] + remaining_pops
                )
                active = np.flatnonzero(~finished)
                word_idx = word_idx[active]
                pos = pos[active]
                ends = ends[active]
                popped = popped[active]
                node = node[active]
        return counts

    def count_texts(self, texts: pa.Array) -> pa.StructArray:
        data, _, lengths, offsets = arrays.find_words(texts)
        words = arrays.from_byte_buffers(
            data[~arrays.is_space(data)], arrays.lengths_to_offsets(lengths)
        ).dictionary_encode()
        word_bytes, word_offsets = arrays.to_byte_buffers(words.dictionary)
        piece_counts = self.count_words(
            word_bytes, word_offsets[:-1], word_offsets[1:]
        )[words.indices.to_numpy()]
        sums = [
            np.diff(arrays.lengths_to_offsets(values)[offsets])
            for values in (np.maximum(piece_counts, 1), piece_counts == 0)
        ]
        return pa.StructArray.from_arrays([np.diff(offsets), *sums], _COUNT_COLUMNS)
