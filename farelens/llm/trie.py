"""A byte trie that supports vectorized traversal with NumPy."""

from collections.abc import Iterable

import numpy as np

DEAD = 0


def build_trie(
    keys: Iterable[tuple[int, bytes]], roots: int = 1
) -> tuple[list[dict[int, int]], list[int]]:
    """Build a trie from `(root, bytes)` keys, with roots numbered from 1.

    Return each node's byte-to-child mapping and each key's terminal node.
    """
    children: list[dict[int, int]] = [{} for _ in range(roots + 1)]
    terminal_nodes = []
    for node, key in keys:
        for byte in key:
            node = children[node].setdefault(byte, len(children))
            if node == len(children):
                children.append({})
        terminal_nodes.append(node)
    return children, terminal_nodes


class Transitions:
    """Trie edges stored as two nibble-indexed lookup tables, an eighth of the size of one byte-indexed table."""

    def __init__(self, children: list[dict[int, int]]):
        edges = [
            (node, byte, child)
            for node, child_by_byte in enumerate(children)
            for byte, child in child_by_byte.items()
        ]
        node, byte, child = np.array(edges, np.int64).reshape(-1, 3).T
        high_idx, row = np.unique(node * 16 + byte // 16, return_inverse=True)
        self._high = np.zeros(len(children) * 16, np.int32)
        self._high[high_idx] = np.arange(1, len(high_idx) + 1) * 16
        self._low = np.full((len(high_idx) + 1) * 16, DEAD, np.int32)
        self._low[(row + 1) * 16 + byte % 16] = child

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for its next byte, or `DEAD` if there is no such transition."""
        return self._low.take(
            self._high.take(nodes * 16 + (next_bytes >> 4)) + (next_bytes & 15)
        )
