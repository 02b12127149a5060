"""Remove long passages that already appear in an earlier document.

Recompression assigns identical windows the same high-level anchor symbol, and adjacent windows
usually share an anchor. Spark therefore processes *spans*, runs of windows with the same anchor,
and filters them in three passes:

1. A span whose anchor occurs in no other document contains no duplicates.
2. A span that occurs in full in an earlier document is entirely a duplicate.
3. The first occurrences of distinct spans that share an anchor are compared window by window.

Spans and windows are verified by 128-bit fingerprints. Each pass aggregates to find the first
document per key and attaches it with a salted join, so a passage may occur any number of times.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.documents import select_texts_with_unique_ids
from tallyrank.llm.recompression import window_anchors
from tallyrank.llm.tasks import find_hot_keys, map_texts
from tallyrank.llm.words import (
    Ragged,
    Words,
    sizes_to_bounds,
    combine_hashes,
    enumerate_repeats,
    ngram_hashes,
    find_runs,
    run_start_mask,
    get_utf8_buffers,
    complete_ngram_mask,
)
from tallyrank.sources.scratch import Workspace, materialize

_FINGERPRINT_COLUMNS = ["print_a", "print_b"]

# Each row is a group of consecutive windows covering a document's word range [start, end).
_WINDOWS_SCHEMA = "doc_id bigint, start int, end int, print_a bigint, print_b bigint"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>, text string"
)


def deduplicate_substrings(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove duplicate passages and return ``(doc_id, n_words, n_removed, removed, text)``.

    A word is removed if it lies in a ``window`` of words that also occurs verbatim in the input
    text of a document with a smaller id. ``removed`` lists the removed word ranges, zero-based and
    end-exclusive. ``text`` is the remaining text with its original whitespace.

    Repeats within a document are kept, and among identical texts the smallest id is kept. Null
    texts are treated as empty, and long texts are never truncated. Rows with a null id are dropped,
    and rows sharing an id count as one document. Other columns are ignored, and empty input gives
    empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_texts_with_unique_ids(documents)
    return map_texts(
        texts.join(_find_duplicate_ranges(texts, window), "doc_id", "left"),
        _remove_ranges,
        _RESULT_SCHEMA,
    )


def _find_duplicate_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Return ``(doc_id, ranges)`` for documents with words to remove. The ranges may overlap."""
    with Workspace() as workspace:

        def join_first_doc(
            rows: DataFrame, key: Sequence[str], how: str = "inner"
        ) -> DataFrame:
            """Join to the ``first`` (smallest) doc id of each key found in multiple documents."""
            key_stats = rows.groupBy(*key).agg(
                *map(
                    F.expr,
                    ("min(doc_id) AS first", "max(doc_id) AS last", "count(*) AS n"),
                )
            )
            shared_keys = workspace.store(key_stats.where("first < last").drop("last"))
            return find_hot_keys(shared_keys, key, "n").join(
                rows, shared_keys.drop("n"), how
            )

        hash_spans = partial(_fingerprint_anchor_spans, window=window)
        spans = workspace.store(
            map_texts(texts, hash_spans, f"{_WINDOWS_SCHEMA}, anchor bigint")
        )
        candidates = workspace.store(
            join_first_doc(spans, ["anchor"], "left_semi"), spans
        )
        annotated = workspace.store(
            join_first_doc(candidates, _FINGERPRINT_COLUMNS, "left"), candidates
        )

        originals = annotated.where("first IS NULL OR first = doc_id").drop(
            "first", *_FINGERPRINT_COLUMNS
        )
        unresolved = _ranges_by_document(
            join_first_doc(originals, ["anchor"], "left_semi")
        )
        hash_windows = partial(_fingerprint_windows, window=window)
        windows = workspace.store(
            map_texts(texts.join(unresolved, "doc_id"), hash_windows, _WINDOWS_SCHEMA)
        )

        verified = annotated.drop("anchor").unionByName(
            join_first_doc(windows, _FINGERPRINT_COLUMNS)
        )
        return materialize(_ranges_by_document(verified.where("doc_id > first")))


def _ranges_by_document(windows: DataFrame) -> DataFrame:
    return windows.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges")
    )


def _fingerprint_anchor_spans(rows: pa.RecordBatch, window: int) -> dict:
    words = Words.between_spaces(rows["text"]).hashes()
    starts = np.flatnonzero(complete_ngram_mask(words.bounds, window))
    anchors = window_anchors(words.values, window)[starts]
    span_starts = np.flatnonzero(
        run_start_mask(anchors) | run_start_mask(words.owners[starts])
    )
    spans = Ragged(starts, np.append(span_starts, len(starts)))
    return {
        **_fingerprint_window_groups(rows, words, spans, window),
        "anchor": anchors[span_starts].view(np.int64),
    }


def _fingerprint_windows(rows: pa.RecordBatch, window: int) -> dict:
    words = Words.between_spaces(rows["text"]).hashes()
    starts, ends = _flatten_ranges(rows["ranges"], words.bounds)
    span_idx, offset = enumerate_repeats(ends - starts - window + 1)
    return _fingerprint_window_groups(
        rows,
        words,
        Ragged(starts[span_idx] + offset, np.arange(len(offset) + 1)),
        window,
    )


def _fingerprint_window_groups(
    rows: pa.RecordBatch, words: Ragged, groups: Ragged, window: int
) -> dict:
    """Return one row per group of consecutive windows, with the sum of their fingerprints."""
    half_hashes = ngram_hashes(words.values, window - window // 2)
    prefix = half_hashes[groups.values]
    suffix = half_hashes[groups.values + window // 2]
    group_starts = groups.values[groups.bounds[:-1]]
    row_idx = words.owners[group_starts]
    starts = group_starts - words.bounds[row_idx]
    return {
        "doc_id": rows["doc_id"].take(row_idx),
        "start": starts,
        "end": starts + groups.sizes + window - 1,
        "print_a": Ragged(combine_hashes(prefix, suffix), groups.bounds)
        .sums()
        .view(np.int64),
        "print_b": Ragged(combine_hashes(suffix, prefix), groups.bounds)
        .sums()
        .view(np.int64),
    }


def _remove_ranges(rows: pa.RecordBatch) -> dict:
    words, (data, offsets) = Words.between_spaces(rows["text"]), get_utf8_buffers(
        rows["text"]
    )
    is_removed = _coverage_mask(
        *_flatten_ranges(rows["ranges"], words.bounds), len(words.starts)
    )
    starts, ends, bounds = find_runs(is_removed, words.bounds)
    row_idx = Ragged(starts, bounds).owners

    # Remove each range together with its trailing whitespace.
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(data))[ends], offsets[row_idx + 1]
    )
    output_data = data[~_coverage_mask(byte_starts, byte_ends, len(data))]
    output_offsets = offsets - sizes_to_bounds(byte_ends - byte_starts)[bounds]
    texts = pa.LargeStringArray.from_buffers(
        len(rows), *map(pa.py_buffer, (output_offsets, output_data))
    )

    relative_ranges = [starts - words.bounds[row_idx], ends - words.bounds[row_idx]]
    removed = pa.StructArray.from_arrays(relative_ranges, ["start", "end"])
    return {
        "doc_id": rows["doc_id"],
        "n_words": np.diff(words.bounds),
        "n_removed": Ragged(ends - starts, bounds).sums(),
        "removed": pa.ListArray.from_arrays(bounds, removed),
        "text": texts.cast(pa.string()),
    }


def _flatten_ranges(
    ranges: pa.ListArray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of all ranges as word offsets from the start of the batch."""
    shift = np.repeat(bounds[:-1], ranges.value_lengths().fill_null(0).to_numpy())
    starts, ends = ranges.flatten().flatten()
    return starts.to_numpy() + shift, ends.to_numpy() + shift


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
