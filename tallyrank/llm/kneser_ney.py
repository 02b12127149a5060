"""Interpolated Kneser-Ney bigram models for two classes, with a shared backoff.

    P(w | v, c) = max(C(v w, c) - D, 0) / C(v, c)           + g(v, c) * P(w | c)
    P(w | c)    = (1 - g) * max(N(w, c) - d, 0) / Z(c)      + g * P(s | c) * M(w) / M(s)
    P(s | c)    = (1 - h) * max(M(s, c) - e, 0) / Y(c)      + h * M(s) / M

A bigram backs off to its word w, and a word to its stem s. Each level's continuation counts, N and
M, are the mass discounted from the level above; for a discount of 1, ``N(w, c)`` is the number of
distinct words preceding w. Counts without a class are pooled over both classes, and the weights g
and h are shared too. An n-gram that is rare in both classes is therefore equally likely in each.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.tasks import map_texts
from tallyrank.llm.words import Ragged, Words
from tallyrank.sources.scratch import Workspace

# A bigram is packed into a 64-bit integer: 24 bits of the previous word's hash, 24 bits of the
# stem's hash, and 16 bits that distinguish words with the same stem.
_WORD_BITS, _ENDING_BITS = 40, 16
_WORD_MASK = (1 << _WORD_BITS) - 1
_STEM_BYTES = 6

_BIGRAM, _CONTEXT, _WORD = range(3)


def distinct_bigrams(texts: pa.Array) -> Ragged:
    """Return each text's distinct bigrams, so that repeated lines carry no extra weight."""
    spans = Words.normalised(texts)
    words = spans.hashes().values
    stems = (
        replace(spans, ends=np.minimum(spans.ends, spans.starts + _STEM_BYTES))
        .hashes()
        .values
    )
    word_ids = (stems << _ENDING_BITS | words >> 64 - _ENDING_BITS) & _WORD_MASK
    contexts = np.insert(words, 0, 0)
    contexts[spans.bounds] = 0
    return Ragged(
        (contexts[:-1] << _WORD_BITS | word_ids).view(np.int64), spans.bounds
    ).distinct()


@dataclass(frozen=True)
class _Table:
    """A lookup table of per-class values for sorted ``keys``. The last row is the default."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, default: float) -> "_Table":
        return cls(
            keys, np.vstack([values, [default] * values.shape[1]]).astype(np.float32)
        )

    def rows(self, keys: np.ndarray) -> np.ndarray:
        indices = self.keys.searchsorted(keys)
        is_known = (
            self.keys.take(indices, mode="clip") == keys if len(self.keys) else False
        )
        return np.where(is_known, indices, len(self.keys))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values.take(self.rows(keys), axis=0)


@dataclass(frozen=True)
class ClassModels:
    """Interpolation terms for labels 0 and 1. ``stems`` are relative to the pooled distribution."""

    bigrams: _Table
    backoffs: _Table
    words: _Table
    pooled_words: _Table
    stems: _Table

    @classmethod
    def from_tuples(cls, tables: tuple) -> "ClassModels":
        """Rebuild the models from the output of ``dataclasses.astuple``."""
        return cls(*(_Table(*table) for table in tables))

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return ``P(w | v, c)`` with one row per bigram and one column per class."""
        words, inverse = np.unique(bigrams & _WORD_MASK, return_inverse=True)
        word_probs = (
            self.words[words]
            + self.pooled_words[words] * self.stems[words >> _ENDING_BITS]
        )
        return (
            self.bigrams[bigrams]
            + self.backoffs[bigrams >> _WORD_BITS] * word_probs[inverse]
        )


def fit_class_models(
    examples: DataFrame,
    bigram_discount: float = 20,
    word_discount: float = 2,
    stem_discount: float = 5,
    max_entries: int = 1_000_000,
) -> ClassModels:
    """Fit both class models on all ``(text, label)`` examples.

    The large ``bigram_discount`` prevents overfitting to passages that some texts of one class
    happen to share. Each table keeps at most the ``max_entries`` most frequent keys, so the models
    can be broadcast; pruned keys back off to the next level.
    """
    with Workspace() as workspace:
        counts = workspace.store(_count_ngrams(examples, bigram_discount))
        bigrams, contexts, words = (
            counts.where(f"kind = {kind}") for kind in (_BIGRAM, _CONTEXT, _WORD)
        )
        stem_totals = f"shiftright(key, {_ENDING_BITS}) AS key", *_discount_exprs(
            word_discount
        )
        stems = workspace.store(
            _sum_counts(words.selectExpr(*stem_totals).toDF("key", "c0", "c1"), "key")
        )
        bigram_level = _BackoffLevel(bigrams, bigram_discount, max_entries)
        context_level = _BackoffLevel(contexts, bigram_discount, max_entries)
        word_level = _BackoffLevel(words, word_discount, max_entries)
        stem_level = _BackoffLevel(stems, stem_discount, max_entries)
        word_totals, stem_totals = _class_totals(words), _class_totals(stems)

    context_totals = _Table.of(
        context_level.keys, np.maximum(context_level.seen, 1), np.inf
    )
    bigram_probs = bigram_level.kept / context_totals[bigram_level.keys >> _WORD_BITS]
    backoffs = np.ones(context_totals.values.shape)
    np.subtract.at(
        backoffs, context_totals.rows(bigram_level.keys >> _WORD_BITS), bigram_probs
    )

    (word_probs, g), (stem_probs, h) = word_level.shares(
        word_totals
    ), stem_level.shares(stem_totals)
    pooled_total = max(stem_totals.sum(), 1)
    backoff_mass = (word_level.seen - word_level.kept).sum(axis=1, keepdims=True)
    return ClassModels(
        _Table.of(bigram_level.keys, bigram_probs, 0),
        _Table.of(context_level.keys, backoffs[:-1], 1),
        _Table.of(word_level.keys, word_probs, 0),
        _Table.of(word_level.keys, g * backoff_mass / pooled_total, g / pooled_total),
        _Table.of(
            stem_level.keys,
            stem_probs * pooled_total / stem_level.seen.sum(axis=1, keepdims=True) + h,
            h,
        ),
    )


class _BackoffLevel:
    """The top ``keys`` of ``(key, c0, c1)`` with raw (``seen``) and discounted (``kept``) counts."""

    def __init__(self, counts: DataFrame, discount: float, max_entries: int):
        frequent = counts.where(F.greatest("c0", "c1") > discount).select(
            "key", "c0", "c1"
        )
        table = (
            frequent.orderBy(F.expr("c0 + c1").desc(), "key")
            .limit(max_entries)
            .toArrow()
        )
        self.keys, *class_counts = (
            column.to_numpy() for column in table.sort_by("key").columns
        )
        self.seen = np.column_stack(class_counts)
        self.kept = np.maximum(self.seen - discount, 0)

    def shares(self, totals: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the discounted per-class probabilities and the shared backoff weight."""
        discounted_totals = self.kept.sum(axis=0)
        if not discounted_totals.all():
            return np.zeros_like(self.kept), 1.0
        level_weight = (discounted_totals / totals).max()
        return level_weight * self.kept / discounted_totals, 1 - level_weight


def _count_ngrams(examples: DataFrame, discount: float) -> DataFrame:
    """Count C(v w, c) above the discount, C(v, c) and N(w, c) as ``(kind, key, c0, c1)``."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        bigrams = distinct_bigrams(batch["text"])
        keys, inverse, totals = np.unique(
            bigrams.values, return_inverse=True, return_counts=True
        )
        positives = np.bincount(
            inverse[batch["label"].to_numpy()[bigrams.owners] == 1], None, len(keys)
        )
        return {"key": keys, "c0": totals - positives, "c1": positives}

    bigrams = _sum_counts(
        map_texts(examples, count_batch, "key bigint, c0 double, c1 double"), "key"
    )
    entries = bigrams.selectExpr(f"""stack(3,
            {_BIGRAM}, key, c0, c1,
            {_CONTEXT}, shiftright(key, {_WORD_BITS}), c0, c1,
            {_WORD}, key & {_WORD_MASK}, {", ".join(_discount_exprs(discount))}
        ) AS (kind, key, c0, c1)""")
    filtered_entries = entries.where(
        f"kind != {_BIGRAM} OR greatest(c0, c1) > {discount}"
    )
    return _sum_counts(filtered_entries, "kind", "key")


def _discount_exprs(discount: float) -> list[str]:
    return [f"least({name}, {discount}d)" for name in ("c0", "c1")]


def _sum_counts(counts: DataFrame, *key: str) -> DataFrame:
    return counts.groupBy(*key).agg(F.sum("c0").alias("c0"), F.sum("c1").alias("c1"))


def _class_totals(counts: DataFrame) -> np.ndarray:
    return np.array(_sum_counts(counts).fillna(0).first())
