"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import numpy as np
import pyarrow as pa

from tallyrank.llm.words import (
    Ragged,
    Words,
    shingles,
    run_start_mask,
    get_utf8_buffers,
)

# Unlisted ASCII characters count as symbols; non-ASCII characters count as letters.
_CHARS_BY_CLASS = {
    "letters": "abcdefghijklmnopqrstuvwxyz",
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": "0123456789",
    "spaces": " \t\v\f",
    "line_breaks": "\n\r",
    "stops": ".,;:",
    "exclamations": "!?",
}
_CHAR_CLASSES = (*_CHARS_BY_CLASS, "symbols")

STATISTICS = (
    *_CHAR_CLASSES,
    "repeated_words",
    "stuttered_words",
    "repeated_trigrams",
    "repeated_lines",
    "short_words",
    "log_words",
    "log_word_length",
    "log_line_length",
)


def _build_byte_class_lookup() -> np.ndarray:
    """Map each UTF-8 lead byte to a character class id. Continuation bytes get an extra id."""
    class_ids = np.repeat(
        [_CHAR_CLASSES.index("symbols"), len(_CHAR_CLASSES), 0], [128, 64, 64]
    )
    for class_id, characters in enumerate(_CHARS_BY_CLASS.values()):
        class_ids[list(characters.encode())] = class_id
    return class_ids


_BYTE_CLASS_LOOKUP = _build_byte_class_lookup()


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a row of `STATISTICS` per text. Fractions are square-rooted to stabilise variance."""
    data, offsets = get_utf8_buffers(texts)
    n_texts = len(texts)
    n_bins = len(_CHAR_CLASSES) + 1
    bin_ids = Ragged(data, offsets).owners * n_bins + _BYTE_CLASS_LOOKUP[data]
    char_counts = np.bincount(bin_ids, minlength=n_texts * n_bins).reshape(
        n_texts, n_bins
    )[:, :-1]

    spans = Words.between_spaces(texts)
    words = spans.hashes()
    lengths = spans.ends - spans.starts
    lines = Words.marked(data, offsets, data != ord("\n")).hashes()
    text_indices = words.owners

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, n_texts) / np.maximum(words.sizes, 1)

    fractions = [
        char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1),
        _duplicate_fraction(words),
        mean_over_words(~(run_start_mask(words.values) | run_start_mask(text_indices))),
        _duplicate_fraction(shingles(words, 3)),
        _duplicate_fraction(lines),
        mean_over_words(lengths <= 3),
    ]
    size_stats = [
        words.sizes,
        mean_over_words(lengths),
        words.sizes / np.maximum(lines.sizes, 1),
    ]
    return np.column_stack([*map(np.sqrt, fractions), *map(np.log1p, size_stats)])


def _duplicate_fraction(items: Ragged) -> np.ndarray:
    return (items.sizes - items.distinct().sizes) / np.maximum(items.sizes, 1)
