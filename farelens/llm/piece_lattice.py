"""Subword segmentation lattice with forward Viterbi scoring and backward A* search for the N best paths.

A node is a byte position in a word and an edge is a piece. The Viterbi score of a node is the score of the best path
from the start of the word to that node. It is therefore an exact heuristic when searching backwards from the end,
and complete paths are popped from the priority queue in score order (Soong and Huang, 1991).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa

from farelens.llm import arrays
from farelens.llm.trie import DEAD, Transitions, build_trie

_KIND_BITS = 24
# The length of the UTF-8 sequence that each byte starts, or 0 for a continuation byte.
CHARACTER_BYTES = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16])


@dataclass(frozen=True)
class EdgeType:
    """The byte length, token id and score of a lattice edge."""

    length: int
    id: int
    score: float


class EdgeTypeIndex:
    """A byte trie of vocabulary pieces, with a fallback edge per byte value for unknown characters."""

    def __init__(self, pieces: dict[bytes, EdgeType], fallbacks: Sequence[EdgeType]):
        children, terminal_nodes = build_trie(
            (1, piece_bytes) for piece_bytes in pieces
        )
        edges = [*fallbacks, *pieces.values()]
        self.transitions = Transitions(children)
        self.at_node = np.full(len(children), -1, np.int32)
        self.at_node[terminal_nodes] = np.arange(len(fallbacks), len(edges))
        self.lengths = np.array([edge.length for edge in edges], np.int32)
        self.ids = np.array([edge.id for edge in edges], np.int32)
        self.scores = np.array([edge.score for edge in edges])

    def match(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and type of every edge in `data`, given the `remaining_bytes` in each position's word."""
        positions, matched_types = [], []
        char_widths = CHARACTER_BYTES[data]
        is_unknown = char_widths > 0
        starts = np.flatnonzero(is_unknown).astype(np.int32)
        nodes, depth = np.ones(len(starts), np.int32), 0
        while len(starts):
            nodes = self.transitions.step(nodes, data.take(starts + depth))
            depth = depth + 1
            type_ids = self.at_node.take(nodes)
            matches = np.flatnonzero(type_ids >= 0)
            positions.append(starts.take(matches))
            matched_types.append(type_ids.take(matches))
            if depth <= 4:
                is_unknown[positions[-1][char_widths.take(positions[-1]) == depth]] = (
                    False
                )
            active = np.flatnonzero(
                (nodes != DEAD) & (remaining_bytes.take(starts) > depth)
            )
            starts = starts.take(active)
            nodes = nodes.take(active)

        fallback_positions = arrays.concat_ranges(
            np.flatnonzero(is_unknown), char_widths[is_unknown]
        ).astype(np.int32)
        fallback_positions = fallback_positions[
            self.lengths[data[fallback_positions]] > 0
        ]
        return np.concatenate([*positions, fallback_positions]), np.concatenate(
            [*matched_types, data[fallback_positions]]
        )


class Lattice:
    """Segmentation lattices for a batch of words, scored together.

    `ids` and `scores` describe each word's best path, and `regrets` is the score gap to its second-best path.
    """

    def __init__(self, words: pa.Array, edge_types: EdgeTypeIndex):
        data, offsets = arrays.to_byte_buffers(words)
        word_indices = arrays.owners(offsets)
        positions, type_ids = edge_types.match(
            data, offsets[1:][word_indices] - np.arange(len(data))
        )

        # Number nodes by depth within their word, which gives a topological order with all start nodes first.
        word_offsets = offsets + np.arange(len(offsets))
        depth = arrays.concat_ranges(
            np.zeros(len(words), np.int64), np.diff(word_offsets)
        )
        depth_order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        node_ids = np.empty(len(depth), np.int32)
        node_ids[depth_order] = np.arange(len(depth))
        end_nodes = node_ids.take(
            positions + word_indices.take(positions) + edge_types.lengths.take(type_ids)
        )
        packed_edges = np.sort(end_nodes.astype(np.int64) << _KIND_BITS | type_ids)
        end_nodes = packed_edges >> _KIND_BITS
        type_ids = packed_edges & (1 << _KIND_BITS) - 1
        self._starts = node_ids.take(
            depth_order.take(end_nodes) - edge_types.lengths.take(type_ids)
        )
        self._ids = edge_types.ids.take(type_ids)
        self._edges_into = arrays.lengths_to_offsets(
            np.bincount(end_nodes, minlength=len(depth))
        )
        self._last_nodes = node_ids[word_offsets[1:] - 1]

        best_scores = np.full(len(depth), -np.inf)
        path_scores = edge_types.scores.take(type_ids)
        best_scores[: len(words)] = 0
        level_offsets = self._edges_into[
            arrays.lengths_to_offsets(np.bincount(depth))
        ].tolist()
        for level in map(slice, level_offsets[1:], level_offsets[2:]):
            path_scores[level] += best_scores.take(self._starts[level])
            np.maximum.at(best_scores, end_nodes[level], path_scores[level])
        # Each edge's score loss relative to the best path into its end node. The sum along a path is its A* priority.
        self._losses = best_scores.take(end_nodes) - path_scores
        self.scores = best_scores[self._last_nodes]
        self._trace_best_paths(end_nodes, node_ids, word_offsets)

    def _trace_best_paths(
        self, end_nodes: np.ndarray, node_ids: np.ndarray, word_offsets: np.ndarray
    ) -> None:
        backpointers = np.zeros(len(node_ids), np.int64)
        second_best_gaps = np.full(len(node_ids), np.inf)
        optimal_edges = np.flatnonzero(self._losses == 0)
        backpointers[end_nodes.take(optimal_edges)] = optimal_edges
        alternative_losses = self._losses.copy()
        alternative_losses[backpointers.take(end_nodes.take(optimal_edges))] = np.inf
        np.minimum.at(second_best_gaps, end_nodes, alternative_losses)

        num_words = len(self._last_nodes)
        on_path = np.zeros(len(node_ids), bool)
        nodes = self._last_nodes
        while len(nodes := nodes[nodes >= num_words]):
            on_path[nodes] = True
            nodes = self._starts.take(backpointers.take(nodes))
        positions = np.flatnonzero(on_path.take(node_ids))
        path_nodes = node_ids.take(positions)
        path_offsets = np.searchsorted(positions, word_offsets)
        self.ids = arrays.lists(
            path_offsets, self._ids.take(backpointers.take(path_nodes))
        )
        self.regrets = np.minimum.reduceat(
            second_best_gaps.take(path_nodes), path_offsets[:-1]
        )

    def search(
        self, words: Sequence[int], n_best: int
    ) -> list[tuple[float, list[list[int]]]]:
        """Return up to `n_best` paths through a sequence of words, best first, as (loss, token ids per word)."""
        last_nodes = self._last_nodes[words].tolist()
        num_start_nodes = len(self._last_nodes)
        # Break priority ties in LIFO order, so the first path found is the one in `ids`.
        results, tiebreaker = [], count(0, -1)
        heap = [(0.0, next(tiebreaker), len(words) - 1, last_nodes[-1], None)]
        while heap and len(results) < n_best:
            loss, _, word_index, node, suffix = heappop(heap)
            if node < num_start_nodes:
                if word_index == 0:
                    results.append((loss, _group_ids_by_word(suffix, len(words))))
                    continue
                word_index, node = word_index - 1, last_nodes[word_index - 1]
            for edge in range(
                self._edges_into.item(node), self._edges_into.item(node + 1)
            ):
                extended_suffix = (word_index, self._ids.item(edge), suffix)
                heappush(
                    heap,
                    (
                        loss + self._losses.item(edge),
                        next(tiebreaker),
                        word_index,
                        self._starts.item(edge),
                        extended_suffix,
                    ),
                )
        return results


def _group_ids_by_word(path: tuple | None, words: int) -> list[list[int]]:
    ids: list[list[int]] = [[] for _ in range(words)]
    while path:
        word_index, piece_id, path = path
        ids[word_index].append(piece_id)
    return ids
