"""Select an anchor symbol for each window of words using recompression (Jeż, 2015).

Rounds alternate between replacing runs of one symbol and replacing left-right pairs with a new
symbol. A symbol's id is the hash of its children, and a hash of the id and round classifies it as
left or right. All tasks therefore derive the same ids without shuffling a dictionary.

Identical passages are parsed identically except near their boundaries. To bound that effect, each
symbol tracks the range of words it depends on. If that range lies inside a window, the symbol is
*interior* and appears in every identical window.
"""

from typing import NamedTuple

import numpy as np

from tallyrank.llm.words import combine_hashes, mix64, run_start_mask

# Each round merges about a quarter of all adjacent pairs.
_GROWTH_PER_ROUND = 4 / 3


class _Symbols(NamedTuple):
    """Symbol i covers the words ``cuts[i]:cuts[i + 1]`` and depends on ``low[i]:high[i]``."""

    names: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def window_anchors(words: np.ndarray, width: int) -> np.ndarray:
    """Return the longest interior symbol of each full sliding window of ``width`` words.

    An anchor depends only on its window, so a batch of texts can be parsed as one sequence.
    """
    if len(words) < width:
        return words[:0]
    offsets = np.arange(len(words) + 1, dtype=np.int32)
    symbols = _Symbols(words, offsets, offsets[:-1], offsets[1:])
    anchors = _Anchors(words, width)
    n_rounds = int(np.log(width) / np.log(_GROWTH_PER_ROUND))
    for seed in mix64(np.arange(1, n_rounds + 1, dtype=np.uint64)):
        symbols, new_idx = _compress_runs(symbols, words)
        anchors.offer(symbols, new_idx)
        symbols, new_idx = _compress_pairs(symbols, seed)
        anchors.offer(symbols, new_idx)
    return anchors.best()


def _compress_runs(symbols: _Symbols, words: np.ndarray) -> tuple[_Symbols, np.ndarray]:
    """Merge runs of equal symbols. Return the result and the indices of the new symbols."""
    ids, offsets, old_low, old_high = symbols
    low = np.minimum(old_low, offsets[:-1] - 1)
    high = np.maximum(old_high, offsets[1:] + 1)
    # The adjacent word usually proves a neighbour differs. If not, include its dependency range.
    first_words = words[offsets[:-1]]
    last_words = words[offsets[1:] - 1]
    for edge_words, side, other_side in ((first_words, 0, 1), (last_words, 1, 0)):
        matches = np.flatnonzero(edge_words[:-1] == edge_words[1:])
        low[matches + side] = np.minimum(
            low[matches + side], old_low[matches + other_side]
        )
        high[matches + side] = np.maximum(
            high[matches + side], old_high[matches + other_side]
        )

    is_run_start = run_start_mask(ids)
    if is_run_start.all():
        return _Symbols(ids, offsets, low, high), offsets[:0]
    bounds = np.append(np.flatnonzero(is_run_start), len(ids))
    run_starts = bounds[:-1]
    run_lengths = np.diff(bounds)
    new_idx = np.flatnonzero(run_lengths > 1)
    ids = ids[run_starts]
    ids[new_idx] = combine_hashes(ids[new_idx], run_lengths[new_idx].view(np.uint64))
    dependency_range = np.minimum.reduceat(low, run_starts), np.maximum.reduceat(
        high, run_starts
    )
    return _Symbols(ids, offsets[bounds], *dependency_range), new_idx


def _compress_pairs(symbols: _Symbols, seed: np.uint64) -> tuple[_Symbols, np.ndarray]:
    """Merge adjacent left-right pairs. Return the result and the indices of the new symbols."""
    ids, offsets, low, high = symbols
    is_left = mix64(ids ^ seed).view(np.int64) < 0
    is_pair_end = np.append(False, is_left[:-1] & ~is_left[1:])
    bounds = np.append(np.flatnonzero(~is_pair_end), len(ids))
    starts = bounds[:-1]
    # Merged or not, a left symbol depends on the next symbol and a right one on the previous.
    neighbours = np.clip(starts + 2 * is_left[starts] - 1, 0, len(ids) - 1)
    new_idx = np.flatnonzero(np.diff(bounds) == 2)
    merged_ids = ids[starts]
    merged_ids[new_idx] = combine_hashes(merged_ids[new_idx], ids[neighbours[new_idx]])
    dependency_range = np.minimum(low[starts], low[neighbours]), np.maximum(
        high[starts], high[neighbours]
    )
    return _Symbols(merged_ids, offsets[bounds], *dependency_range), new_idx


class _Anchors:
    """Tracks each window's best symbol, packed as its length (high bits) and id (low bits).

    A symbol is interior to a range of windows, so candidates are stored in a sparse table. Each
    entry in row k applies to 2**k windows, and any range is the union of two such intervals.
    """

    def __init__(self, words: np.ndarray, width: int):
        self._width = width
        self._length_bits = width.bit_length()
        self._offers = np.zeros((self._length_bits, len(words) - width + 1), np.uint64)
        self._offers[0] = words[: len(words) - width + 1] >> self._length_bits

    def offer(self, symbols: _Symbols, new_idx: np.ndarray) -> None:
        n_windows = self._offers.shape[1]
        first_window = np.maximum(symbols.high[new_idx] - self._width, 0)
        count = np.minimum(symbols.low[new_idx] + 1, n_windows) - first_window
        new_idx = new_idx[count > 0]
        first_window = first_window[count > 0]
        count = count[count > 0]
        lengths = (symbols.cuts[new_idx + 1] - symbols.cuts[new_idx]).astype(np.uint64)
        keys = (
            lengths << 64 - self._length_bits
            | symbols.names[new_idx] >> self._length_bits
        )
        level = np.log2(count).astype(np.int64)
        for start in (first_window, first_window + count - (1 << level)):
            np.maximum.at(self._offers.ravel(), level * n_windows + start, keys)

    def best(self) -> np.ndarray:
        best = self._offers[-1]
        for level in reversed(range(len(self._offers) - 1)):
            parent_best = best
            best = np.maximum(best, self._offers[level])
            half = 1 << level
            best[half:] = np.maximum(best[half:], parent_best[:-half])
        return best
