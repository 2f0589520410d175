"""SetSketch (Ertl, 2021): a sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element is hashed to one exponentially distributed value per register. A register stores the minimum value,
quantised to the index of an exponentially spaced bucket, so a sketch uses two bytes per register.
"""

from dataclasses import dataclass

import numpy as np

from farelens.llm.arrays import mix64, slice_by_size

_CACHED_ELEMENTS = 1 << 15
_GRID_POINTS = 65


@dataclass(frozen=True)
class SetSketch:
    """Parameters shared by comparable sketches: `base` sets the bucket spacing and `rate` the exponential rate."""

    registers: int = 192
    base: float = 1.001
    rate: float = 20.0
    seed: int = 0

    def of_sets(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of registers per set of well-mixed 64-bit hashes. Empty sets get all-zero registers."""
        register_seeds = np.arange(1, self.registers + 1, dtype=np.uint64) + np.uint64(
            self.seed * self.registers
        )
        multipliers = mix64(register_seeds) | np.uint64(1)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        ends = offsets[non_empty + 1]
        min_hashes = np.empty((self.registers, len(non_empty)), np.uint64)
        for part in slice_by_size(ends - starts, _CACHED_ELEMENTS):
            block = hashes[starts[part][0] : ends[part][-1]]
            block_offsets = starts[part] - starts[part][0]
            for register, multiplier in enumerate(multipliers):
                min_hashes[register, part] = np.minimum.reduceat(
                    block * multiplier, block_offsets
                )

        exponential = (
            -np.log1p(-((min_hashes.T >> np.uint64(12)) + 0.5) / 2**52) / self.rate
        )
        sketches = np.zeros((len(offsets) - 1, self.registers), "<u2")
        sketches[non_empty] = np.clip(
            np.floor(1 - np.log(exponential) / np.log(self.base)), 0, 2**16 - 1
        )
        return sketches

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the sketch of the union of two sets."""
        return np.maximum(left, right)

    def estimate(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum-likelihood Jaccard estimate and a log-likelihood ratio for each pair of sketches.

        The joint likelihood uses the counts of greater, smaller and equal registers. The ratio compares the estimate
        with `threshold`: it is 0 if the estimate meets the threshold, and infinite if the set sizes rule that out.
        """
        n_greater = (left > right).sum(1, keepdims=True)
        n_less = (left < right).sum(1, keepdims=True)
        left_fraction = (left_sizes / (left_sizes + right_sizes))[:, None]

        def probability_greater(
            size_fraction: np.ndarray, jaccard: np.ndarray
        ) -> np.ndarray:
            exclusive_fraction = np.maximum(
                size_fraction - (1 - size_fraction) * jaccard, 1e-12
            )
            return -np.log1p(-exclusive_fraction * (1 - 1 / self.base)) / np.log(
                self.base
            )

        def log_likelihood(jaccard: np.ndarray) -> np.ndarray:
            p_greater = probability_greater(left_fraction, jaccard)
            p_less = probability_greater(1 - left_fraction, jaccard)
            equal_term = (self.registers - n_greater - n_less) * np.log(
                np.maximum(1 - p_greater - p_less, 1e-12)
            )
            return n_greater * np.log(p_greater) + n_less * np.log(p_less) + equal_term

        grid = np.minimum(
            left_fraction / (1 - left_fraction), (1 - left_fraction) / left_fraction
        ) * np.linspace(0, 1, _GRID_POINTS)
        log_likelihoods = log_likelihood(grid)
        estimates = grid[np.arange(len(grid)), log_likelihoods.argmax(1)]
        log_ratios = (
            log_likelihoods.max(1)
            - log_likelihood(np.full_like(left_fraction, threshold))[:, 0]
        )
        return estimates, np.select(
            [estimates >= threshold, grid[:, -1] < threshold - 1e-4],
            [0.0, np.inf],
            log_ratios,
        )
