"""Vectorized tokenization and hashing of text batches, using flat NumPy arrays inside a task."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MAY_BE_ALPHANUMERIC = np.array(
    [code > 127 or chr(code).isalnum() for code in range(256)]
)


@dataclass(frozen=True)
class Ragged:
    """One list of values per text: text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        sizes = pc.list_value_length(lists).to_numpy()
        return cls(
            pc.list_flatten(lists).to_numpy().view(np.uint64), sizes_to_bounds(sizes)
        )

    @classmethod
    def joined(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Concatenate each text's values across ``parts``, which must cover the same texts."""
        order = np.concatenate([part.owners for part in parts]).argsort(kind="stable")
        values = np.concatenate([part.values for part in parts])
        return cls(values[order], sum(part.bounds for part in parts))

    def to_arrow(self) -> pa.ListArray:
        """Convert the hashes to a column of type ``array<bigint>``."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.bounds[text] : self.bounds[text + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def sums(self) -> np.ndarray:
        """Sum each text's values, modulo 2**64."""
        return np.diff(
            np.cumulative_sum(self.values, include_initial=True)[self.bounds]
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> "Ragged":
        """Return each text's distinct values in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_run_start = np.append(run_start_mask(values), True)
        is_run_start[self.bounds] = True
        return Ragged(values, self.bounds).where(is_run_start[:-1])


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in the UTF-8 ``data`` of a text batch. Null texts have no words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace: spaces and the control characters from tab to CR."""
        data, offsets = get_utf8_buffers(texts)
        return cls.marked(data, offsets, (data != 32) & ((data < 9) | (data > 13)))

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Lower-case, then split on whitespace and ASCII, Latin-1, general and CJK punctuation."""
        data, offsets = get_utf8_buffers(pc.utf8_lower(texts))
        word_mask = _MAY_BE_ALPHANUMERIC[data]
        for lead, max_second_byte, length in (
            (0xC2, 0xBF, 2),
            (0xE2, 0x81, 3),
            (0xE3, 0x80, 3),
        ):
            lead_positions = np.flatnonzero(data == lead)
            punctuation_starts = lead_positions[
                data[lead_positions + 1] <= max_second_byte
            ]
            word_mask[punctuation_starts[:, None] + np.arange(length)] = False
        return cls.marked(data, offsets, word_mask)

    @classmethod
    def marked(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Build word spans from the runs of bytes where ``word_mask`` is True."""
        return cls(data, *find_runs(word_mask, offsets))

    def hashes(self) -> Ragged:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        windows = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def read_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return windows[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]

        lengths = self.ends - self.starts
        hashes = (
            mix64(read_chunks(self.starts, self.ends))
            + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(lengths > 8)
        word_indices, chunk_indices = enumerate_repeats((lengths[long_words] - 1) // 8)
        word_indices = long_words[word_indices]
        offsets = 8 * chunk_indices + 8
        tail_chunks = read_chunks(
            self.starts[word_indices] + offsets, self.ends[word_indices]
        )
        np.add.at(
            hashes, word_indices, combine_hashes(offsets.view(np.uint64), tail_chunks)
        )
        return Ragged(mix64(hashes), self.bounds)

    def spelled(self) -> list[list[bytes]]:
        """Return the words of each text as a list of byte strings."""
        data = self.data.tobytes()
        spans = zip(self.starts.tolist(), self.ends.tolist(), strict=True)
        words = [data[start:end] for start, end in spans]
        return [words[start:end] for start, end in pairwise(self.bounds.tolist())]


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the ``len(texts) + 1`` boundary offsets."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-text bounds of the runs of True, split at text boundaries."""
    before = np.insert(mask, 0, False)
    after = np.append(mask, False)
    is_boundary = ~(before & after)
    is_boundary[offsets] = True
    starts = np.flatnonzero(after & is_boundary)
    return (
        starts,
        np.flatnonzero(before & is_boundary),
        np.searchsorted(starts, offsets),
    )


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each window of ``width`` words. A shorter, non-empty text is padded to one shingle."""
    pad_sizes = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_sizes), 0)
    bounds = sizes_to_bounds(words.sizes + pad_sizes)
    return Ragged(ngram_hashes(padded, width), bounds).where(
        complete_ngram_mask(bounds, width)
    )


def phrase_hashes(words: Ragged, length: int, width: int) -> Ragged:
    """Hash each window of ``length`` words, padded to ``width`` like a short text in `shingles`."""
    positions = Ragged(np.arange(len(words.values)), words.bounds)
    starts = positions.where(complete_ngram_mask(words.bounds, length))
    padded = np.zeros((width, len(starts.values)), np.uint64)
    padded[:length] = words.values[starts.values + np.arange(length)[:, None]]
    return Ragged(ngram_hashes(padded, width)[0], starts.bounds)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each full window ``hashes[i:i + width]`` by repeatedly doubling the window size."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        window_size += step
    return hashes


def complete_ngram_mask(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions where ``width`` words fit within the same text."""
    return np.arange(bounds[-1]) + width <= np.repeat(bounds[1:], np.diff(bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine an ordered pair of hashes into one hash."""
    return mix64(first * _HASH_MULTIPLIER + second)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def enumerate_repeats(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return index arrays for all ``(i, j)`` with ``j < counts[i]``, in order."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - sizes_to_bounds(counts)[indices]
