"""Unigram and bigram counting over Arrow batches. This module is serialized with the tasks."""

import sys
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# N-grams are hash-partitioned into shards ("share"). Each row packs many, newline-delimited.
PARTS_SCHEMA = (
    "lang string, share int, grams string, cnt array<bigint>, n_docs array<bigint>"
)
TOTALS_SCHEMA = "lang string, gram string, cnt bigint, n_docs bigint"

BYTES_AT_ONCE = 8_000_000
_ROWS_PER_BATCH = 100_000


def gram_counts(
    batches: Iterator[pa.RecordBatch], n_shares: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts for ``(lang, text)`` batches, which must not contain nulls.

    Documents are never split across chunks, so the partial counts are additive.
    """
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            chunk_ids = pc.binary_length(texts).to_numpy().cumsum() // BYTES_AT_ONCE
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), None]
            ):
                for ngrams, hashes, *counts in _count_ngrams(
                    texts[start:end].cast(pa.string())
                ):
                    yield _build_shard_batch(
                        lang.as_py(),
                        (hashes % n_shares).astype(np.int32),
                        ngrams,
                        counts,
                    )


def add_counts(parts: pa.Table) -> pa.Table:
    """Sum the partial counts from `gram_counts` for one language and shard."""
    encoded = pc.dictionary_encode(
        pc.list_flatten(pc.split_pattern(parts["grams"], "\n"))
    )
    encoded = encoded.combine_chunks()
    ngrams = encoded.dictionary
    codes = encoded.indices.to_numpy()
    sums = {
        name: np.bincount(codes, pc.list_flatten(parts[name]).to_numpy()).astype(
            np.int64
        )
        for name in ("cnt", "n_docs")
    }
    totals = pa.table(
        {"lang": pa.repeat(parts["lang"][0], len(ngrams)), "gram": ngrams, **sums}
    )
    return pa.Table.from_batches(totals.to_batches(_ROWS_PER_BATCH))


def _build_shard_batch(
    lang: str, shard_ids: np.ndarray, ngrams: pa.Array, counts: list
) -> pa.RecordBatch:
    order = np.argsort(shard_ids)
    offsets = np.flatnonzero(np.diff(shard_ids[order], prepend=-1, append=-1)).astype(
        np.int32
    )
    ngrams, *counts = (
        pa.ListArray.from_arrays(offsets, x.take(order)) for x in (ngrams, *counts)
    )
    columns = [
        [lang] * len(ngrams),
        shard_ids[order[offsets[:-1]]],
        pc.binary_join(ngrams, "\n"),
    ]
    return pa.record_batch(
        [*columns, *counts], ["lang", "share", "grams", "cnt", "n_docs"]
    )


def _count_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield unigrams, then bigrams, with their hashes and the counts from `_count_frequencies`."""
    for separator, replacement in (("\r", "\n"), ("\t", " "), ("\f", " ")):
        texts = pc.replace_substring(texts, separator, replacement)
    lines = pc.split_pattern(texts, "\n")
    tokens = pc.split_pattern(lines.flatten(), " ")
    is_word = pc.not_equal(tokens.flatten(), "")
    line_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    doc_indices = pc.list_parent_indices(lines).to_numpy()[line_indices]
    encoded = pc.dictionary_encode(tokens.flatten().filter(is_word))
    words = encoded.dictionary
    codes = encoded.indices.to_numpy().astype(np.int64)
    hashes = np.fromiter(
        map(zlib.crc32, words.cast(pa.binary()).to_numpy(False)), np.int64
    )
    if len(codes):
        yield words, hashes, *_count_frequencies(codes, doc_indices, len(texts))
    if len(starts := np.flatnonzero(np.diff(line_indices) == 0)):
        bigram_keys = codes[starts] * len(words) + codes[starts + 1]
        unique_keys, bigram_codes = np.unique(bigram_keys, return_inverse=True)
        first, second = divmod(unique_keys, len(words))
        bigrams = pc.binary_join_element_wise(
            words.take(first), words.take(second), " "
        )
        bigram_hashes = hashes[first] ^ (hashes[second] >> 1)
        yield bigrams, bigram_hashes, *_count_frequencies(
            bigram_codes, doc_indices[starts], len(texts)
        )


def _count_frequencies(
    codes: np.ndarray, doc_indices: np.ndarray, n_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total count and document frequency of each code."""
    code_doc_keys = np.sort(codes * n_docs + doc_indices)
    return np.bincount(codes), np.bincount(
        code_doc_keys[np.diff(code_doc_keys, prepend=-1) > 0] // n_docs
    )
