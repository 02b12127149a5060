"""Parity sketches of shingle sets, used to bound Jaccard similarity.

Each shingle is XOR-ed into the sketch at a position determined by its hash, so shingles common to
both sets cancel out. The Hamming distance between two sketches, in bits or in blocks, is therefore
a lower bound on the size of the sets' symmetric difference.
"""

import math
from dataclasses import dataclass

import numpy as np

from tallyrank.llm.words import (
    Ragged,
    sizes_to_bounds,
    combine_hashes,
    enumerate_repeats,
)

_MIN_BAND = 8
_EXTRA_BLOCKS = 6


@dataclass(frozen=True)
class BandedSketches:
    """Sketches of the sets indexed by ``owners``. Similar sets share at least ``needed`` blocks."""

    owners: np.ndarray
    needed: np.ndarray
    blocks: Ragged


@dataclass(frozen=True)
class JaccardThreshold:
    """Two sets are similar if their intersection is at least ``percent`` of their union."""

    percent: int

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes are similar."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def banded_sketches(self, sets: Ragged, spread: float) -> BandedSketches:
        """Sketch each non-empty, sorted set for every size band in which it could match.

        A pair is compared in the band of its larger set, so each set needs its own band and
        possibly the next. A band's block count is ``spread`` times its maximum symmetric
        difference, plus padding. Each block is hashed with its band and index to form a join key.
        """
        limits, sizes = self._band_limits(), sets.sizes
        max_match_sizes = sizes * 100 // self.percent
        first_band = limits.searchsorted(sizes)
        last_band = limits.searchsorted(max_match_sizes)
        set_idx, band_offset = enumerate_repeats(
            (sizes > 0) * (1 + last_band - first_band)
        )
        limit = limits[first_band[set_idx] + band_offset]
        n_blocks = (spread * self.max_difference(limit, limit)).astype(
            np.int64
        ) + _EXTRA_BLOCKS
        bounds = sizes_to_bounds(n_blocks)

        # Shingles are bucketed by their leading bits, so each block is a slice of the sorted set.
        sketch_idx, offset = enumerate_repeats(sizes[set_idx])
        values = sets.values[sets.bounds[set_idx][sketch_idx] + offset]
        block_idx = bounds[sketch_idx] + (
            (values >> 33).view(np.int64) * n_blocks[sketch_idx] >> 31
        )
        prefix_xor = np.bitwise_xor.accumulate(np.insert(values, 0, 0))
        prefix_xor = prefix_xor[
            sizes_to_bounds(np.bincount(block_idx, minlength=bounds[-1]))
        ]

        sketch_idx, offset = enumerate_repeats(n_blocks)
        keys = combine_hashes(
            (limit[sketch_idx] << 30 ^ offset).view(np.uint64),
            prefix_xor[:-1] ^ prefix_xor[1:],
        )
        max_diff = self.max_difference(
            sizes[set_idx], np.minimum(limit, max_match_sizes[set_idx])
        )
        return BandedSketches(set_idx, n_blocks - max_diff, Ragged(keys, bounds))

    def _band_limits(self) -> np.ndarray:
        """Return each band's maximum set size. Similar sets fall in the same or adjacent bands."""
        limits = [_MIN_BAND]
        while limits[-1] < 2**31 * 100 // self.percent:
            limits.append(math.ceil(limits[-1] * max(1.5, 100 / self.percent)))
        return np.array(limits)


class SetComparison:
    """Compares a bounded number of sets, prefiltering by sketch before exact verification."""

    def __init__(self, sets: Ragged, threshold: JaccardThreshold):
        self.sizes = sets.sizes
        self._sets, self._similarity = sets, threshold
        self._sketches = bit_sketches(sets, 1 + self.sizes.max() // 16)

    def similar(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and Jaccard scores of the ``candidates`` similar to ``query``."""
        max_diff = self._similarity.max_difference(
            self.sizes[query], self.sizes[candidates]
        )
        distances = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[query]
        ).sum(axis=1)
        for i in np.flatnonzero(distances <= max_diff):
            pair = self._sets[query], self._sets[candidates[i]]
            distances[i] = len(np.setxor1d(*pair, assume_unique=True))
        matches = np.flatnonzero(distances <= max_diff)
        size_sums = self.sizes[query] + self.sizes[candidates[matches]]
        return matches, (size_sums - distances[matches]) / (
            size_sums + distances[matches]
        )

    def leaders(self) -> np.ndarray:
        """Label each set with the smallest index in its connected component.

        Sets already known to be connected are not compared.
        """
        labels = np.arange(len(self.sizes))
        unvisited, stack = labels.copy(), []
        while len(unvisited):
            if not stack:
                stack, unvisited = [unvisited[0]], unvisited[1:]
            current = stack.pop()
            matches, _ = self.similar(current, unvisited)
            labels[unvisited[matches]] = labels[current]
            stack.extend(unvisited[matches])
            unvisited = np.delete(unvisited, matches)
        return labels


def bit_sketches(sets: Ragged, n_words: int) -> np.ndarray:
    """Build a sketch of ``n_words`` 64-bit words per set, in which each shingle flips one bit."""
    sketches = np.zeros(len(sets.sizes) * n_words, np.uint64)
    word_idx = sets.owners * n_words + (sets.values >> 6).view(np.int64) % n_words
    np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (sets.values & 63))
    return sketches.reshape(-1, n_words)
