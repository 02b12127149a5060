"""Detect short benchmark items inside long documents using MinHash containment search.

The fraction of an item's bottom-k MinHash values found in a document estimates its containment,
regardless of document length. Items are partitioned by size, in powers of two. Each partition's
sketches hold more values than a matching document is allowed to miss, so by the pigeonhole
principle there are no false negatives. Candidates are then verified against the unhashed words.

Items shorter than a shingle are partitioned by exact length and looked up as whole phrases.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.llm.documents import select_texts_with_unique_ids
from tallyrank.llm.tasks import find_hot_keys, lookup, map_texts
from tallyrank.llm.words import (
    Ragged,
    Words,
    enumerate_repeats,
    phrase_hashes,
    shingles,
)
from tallyrank.operators.skew import fan_out
from tallyrank.sources.scratch import Workspace, materialize

_BLOOM_BITS_PER_VALUE = 256
_MAX_BLOOM_WORDS = 1 << 22
_ITEMS_PER_CHECK = 256


@dataclass(frozen=True)
class _ContainmentRule:
    """A document matches if it has at least ``percent`` of an item's ``width``-word shingles.

    To match shorter items, document n-grams of each length in ``phrase_lengths`` are also checked.
    """

    width: int
    percent: int
    phrase_lengths: tuple[int, ...] = ()

    def hashed_offers(self, texts: pa.Array) -> list[Ragged]:
        word_hashes = Words.normalised(texts).hashes()
        phrases = (
            phrase_hashes(word_hashes, length, self.width)
            for length in self.phrase_lengths
        )
        return [shingles(word_hashes, self.width), *phrases]

    def spelled_shingles(self, words: list[bytes]) -> set[tuple[bytes, ...]]:
        return _ngrams(words, min(self.width, len(words)))

    def spelled_offers(self, words: list[bytes]) -> set[tuple[bytes, ...]]:
        ngrams = self.spelled_shingles(words)
        ngrams.update(*(_ngrams(words, length) for length in self.phrase_lengths))
        return ngrams

    def may_lack(self, shingle_counts: np.ndarray) -> np.ndarray:
        return shingle_counts * (100 - self.percent) // 100


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    min_phrase_words: int = 3,
) -> DataFrame:
    """Return ``(doc_id, item_id, n_shingles, n_shared, containment)`` per document-item match.

    A document matches a benchmark ``(item_id, text)`` if at least ``min_percent`` (inclusive) of
    the item's distinct shingles occur anywhere in its text. Case and punctuation are ignored. An
    item of fewer than ``shingle_words`` words is a single shingle, matched as a contiguous phrase.
    Items shorter than ``min_phrase_words``, such as "Yes.", would cause false positives that way,
    so they match only documents consisting of exactly those words.

    Null texts, texts without words and documents without an id never match. Rows sharing a
    ``doc_id`` count as one document, and items are deduplicated. Other columns are ignored, and
    an empty input gives an empty result.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError("shingles need a word, and min_percent must be from 1 to 100")
    rule = _ContainmentRule(shingle_words, min_percent)
    with Workspace() as workspace:
        items = workspace.store(_add_minhash_sketches(benchmark, rule))
        phrases = items.where(
            F.col("n_words").between(max(min_phrase_words, 1), shingle_words - 1)
        )
        rule = replace(
            rule, phrase_lengths=tuple(phrases.agg(F.collect_set("n_words")).first()[0])
        )
        index = items.select("item", "needed", F.explode("minhashes").alias("minhash"))
        bloom_filter = _broadcast_bloom_filter(index)
        candidate_docs = workspace.store(
            _probe(select_texts_with_unique_ids(documents), bloom_filter, rule)
        )
        bloom_filter.destroy()

        hits = candidate_docs.select("doc_id", F.explode("minhashes").alias("minhash"))
        hit_counts = (
            lookup(hits, index.distinct(), "minhash")
            .groupBy("doc_id", "item", "needed")
            .count()
        )
        candidates = workspace.store(
            hit_counts.where("count >= needed").select("doc_id", "item")
        )
        hot_keys = find_hot_keys(candidates, "item")
        with_item_text = hot_keys.join(
            candidates, items.select("item", "text").distinct()
        )
        verified = _verify_candidates(
            with_item_text, candidate_docs.select("doc_id", "text"), rule
        )
        matches = hot_keys.join(verified, items.select("item", "item_id").distinct())
        containment = "n_shared / n_shingles AS containment"
        return materialize(
            matches.selectExpr(
                "doc_id", "item_id", "n_shingles", "n_shared", containment
            )
        )


def _add_minhash_sketches(benchmark: DataFrame, rule: _ContainmentRule) -> DataFrame:
    """Add ``n_words``, ``minhashes``, ``needed`` (minimum hit count) and ``item`` (text hash)."""

    def compute_sketches(batch: pa.RecordBatch) -> dict:
        word_hashes = Words.normalised(batch["text"]).hashes()
        shingle_sets = shingles(word_hashes, rule.width).distinct()
        partition_limits = 1 << np.ceil(
            np.log2(np.maximum(shingle_sets.sizes, 1))
        ).astype(int)
        sketch_sizes = np.minimum(
            rule.may_lack(partition_limits) * 5 // 4 + 2, shingle_sets.sizes
        )
        item_indices, positions = enumerate_repeats(shingle_sets.sizes)
        return {
            "item_id": batch["item_id"],
            "text": batch["text"],
            "n_words": word_hashes.sizes,
            "minhashes": shingle_sets.where(
                positions < sketch_sizes[item_indices]
            ).to_arrow(),
            "needed": sketch_sizes - rule.may_lack(shingle_sets.sizes),
        }

    items = benchmark.select("item_id", "text")
    schema = f"{items.schema.toDDL()}, n_words bigint, minhashes array<bigint>, needed bigint"
    return map_texts(items, compute_sketches, schema).withColumn(
        "item", F.sha2("text", 256)
    )


def _broadcast_bloom_filter(index: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of the sketches. Its 32 MB cap can only add false positives."""
    target_words = max(index.count() * _BLOOM_BITS_PER_VALUE // 64, 1 << 16)
    n_words = min(1 << math.ceil(math.log2(target_words)), _MAX_BLOOM_WORDS)

    @F.arrow_udf("bigint")
    def to_masks(minhashes: pa.Array) -> pa.Array:
        return pa.array(
            _bloom_masks(minhashes.to_numpy().view(np.uint64)).view(np.int64)
        )

    words = (
        index.groupBy(F.pmod("minhash", n_words))
        .agg(F.bit_or(to_masks("minhash")))
        .toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[words[0].to_numpy()] = words[1].to_numpy()
    return index.sparkSession.sparkContext.broadcast(bloom_filter.view(np.uint64))


def _bloom_masks(hashes: np.ndarray) -> np.ndarray:
    """Pick four mask bits from each hash's middle bits, as a MinHash's high bits are mostly 0."""
    return np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> shift & 63) for shift in (22, 28, 34, 40)]
    )


def _probe(
    texts: DataFrame, bloom_filter: Broadcast, rule: _ContainmentRule
) -> DataFrame:
    """Return the documents with Bloom filter hits, along with the matching shingle hashes."""

    def apply_bloom_filter(ngram_hashes: Ragged) -> Ragged:
        masks = _bloom_masks(ngram_hashes.values)
        filter_words = bloom_filter.value[
            ngram_hashes.values & len(bloom_filter.value) - 1
        ]
        return ngram_hashes.where(filter_words & masks == masks)

    def probe_batch(batch: pa.RecordBatch) -> dict:
        hits = Ragged.joined(
            [*map(apply_bloom_filter, rule.hashed_offers(batch["text"]))]
        ).distinct()
        candidate_docs = batch.append_column("minhashes", hits.to_arrow()).filter(
            hits.sizes > 0
        )
        return dict(
            zip(candidate_docs.column_names, candidate_docs.columns, strict=True)
        )

    return map_texts(
        texts, probe_batch, "doc_id bigint, text string, minhashes array<bigint>"
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, rule: _ContainmentRule
) -> DataFrame:
    """Filter candidates by exact containment, shingling each document once per batch of items."""
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("item"))
    item_batches = (
        fan_out(candidates, "doc_id")
        .withColumn("bundle", F.floor(row_number / _ITEMS_PER_CHECK))
        .groupBy("doc_id", "bundle")
        .agg(F.collect_list(F.struct("item", "text")).alias("items"))
    )

    def count_shared_shingles(batch: pa.RecordBatch) -> dict:
        doc_ngrams = [
            *map(rule.spelled_offers, Words.normalised(batch["text"]).spelled())
        ]
        doc_indices = batch["items"].value_parent_indices()
        items = batch["items"].flatten()
        item_ngrams = map(
            rule.spelled_shingles, Words.normalised(items.field("text")).spelled()
        )
        pairs = zip(doc_indices.to_pylist(), item_ngrams, strict=True)
        counts = np.array(
            [(len(ngrams), len(ngrams & doc_ngrams[idx])) for idx, ngrams in pairs]
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "item": items.field("item"),
            "n_shingles": counts[:, 0],
            "n_shared": counts[:, 1],
        }

    schema = "doc_id bigint, item string, n_shingles bigint, n_shared bigint"
    overlaps = map_texts(
        item_batches.join(texts, "doc_id"), count_shared_shingles, schema
    )
    return overlaps.where(f"100 * n_shared >= {rule.percent} * n_shingles")


def _ngrams(words: list[bytes], length: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[offset:] for offset in range(length)), strict=False))
