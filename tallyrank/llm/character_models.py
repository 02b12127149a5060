"""Character-level Markov models that distinguish random strings from ordinary identifiers."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.documents import bounded_sample, select_texts
from tallyrank.llm.tasks import sum_over_partitions
from tallyrank.llm.words import enumerate_repeats, get_utf8_buffers

# Characters used in keys and tokens. Code 0 represents all others and start-of-string padding.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
BYTE_TO_CODE = np.array([ALPHABET.find(chr(byte)) + 1 for byte in range(256)], np.uint8)
_TRIGRAM_SHAPE = (len(ALPHABET) + 1,) * 3

# Minimum interpolation weight of the next lower-order model, which limits the impact of a typo.
_MIN_BACKOFF = 0.3
_PRIOR_COUNT = 50

# Common encodings of generated keys, as SQL expressions over `noise` (32 random bytes).
_RANDOM_TOKEN_EXPRS = (
    "rtrim('=', base64(noise))",
    "translate(base64(noise), '+/=', '-_')",
    "lower(translate(base64(noise), '+/=', ''))",
    "upper(translate(base64(noise), '+/=', ''))",
    "hex(noise)",
    "lower(hex(noise))",
)

# Common formats of names, paths, dates and numbers, as SQL over three words and a number.
_ORDINARY_TOKEN_EXPRS = (
    "concat(a, lower(b))",
    "upper(concat(a, b))",
    "concat(lower(a), initcap(b), initcap(c))",
    "concat(initcap(a), initcap(b), n % 100)",
    "lower(concat_ws('_', a, b, c))",
    "upper(concat_ws('_', a, b, c))",
    "lower(concat_ws('-', a, b, c, n % 10000))",
    "lower(concat_ws('/', '', a, b, n % 1000, c))",
    "string(date_from_unix_date(int(n % 25000)))",
    "string(n)",
    "repeat(substr('-_+/', int(n % 4) + 1, 1), 8)",
)


@dataclass(frozen=True)
class RandomnessModel:
    """Trigram log-likelihood ratios: ``log P_random(c | a, b) - log P_ordinary(c | a, b)``."""

    log_ratios: np.ndarray

    def evidence(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood ratio, in nats, of each string ``data[start:end]``."""
        string_indices, trigram_indices = _index_trigrams(data, starts, ends)
        return np.bincount(
            string_indices, self.log_ratios.ravel()[trigram_indices], len(starts)
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both second-order models on all ``(token, is_random)`` rows, ignoring rows with nulls.

    If either class is missing, the models cannot be compared and every string scores 0.
    """

    def count_trigrams(batch: pa.RecordBatch) -> np.ndarray:
        data, offsets = get_utf8_buffers(batch["token"])
        string_indices, trigram_indices = _index_trigrams(
            data, offsets[:-1], offsets[1:]
        )
        size = np.prod(_TRIGRAM_SHAPE)
        trigram_indices += (
            size * batch["is_random"].to_numpy(zero_copy_only=False)[string_indices]
        )
        return np.bincount(trigram_indices, minlength=2 * size).reshape(
            2, *_TRIGRAM_SHAPE
        )

    valid_samples = samples.select("token", F.col("is_random").cast("boolean")).dropna()
    ordinary, random = sum_over_partitions(
        valid_samples, count_trigrams, (2, *_TRIGRAM_SHAPE)
    )
    log_ratios = np.log(
        _estimate_transition_probs(random) / _estimate_transition_probs(ordinary)
    )
    return RandomnessModel(
        (log_ratios * (ordinary.any() and random.any())).astype(np.float32)
    )


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = 2_000
) -> DataFrame:
    """Generate synthetic ``(token, is_random)`` samples for a corpus without manual labels.

    Ordinary identifiers are built from the plain words of at most ``max_documents`` full documents,
    so they reflect the corpus's languages. One random string is generated per identifier.
    """
    sampled = bounded_sample(
        documents, select_texts(documents).select("doc_id"), max_documents
    )
    word_regex = r"(?<![A-Za-z0-9+/])(?:[A-Z]?[a-z]{1,20}|[A-Z]{2,20})(?![A-Za-z0-9+/])"
    triples = (
        sampled.select(
            "doc_id", F.regexp_extract_all("text", F.lit(word_regex), 0).alias("words")
        )
        .select("*", F.expr("explode(sequence(0, size(words), 3)) AS at"))
        .where("at + 2 < size(words)")
        .selectExpr(
            "words[at] AS a",
            "words[at + 1] AS b",
            "words[at + 2] AS c",
            "shiftrightunsigned(xxhash64(doc_id, at), 1) AS n",
            "unhex(sha2(concat_ws(' ', doc_id, at), 256)) AS noise",
        )
    )
    ordinary, random = (
        f"elt(int(pmod(hash(n), {len(exprs)})) + 1, {', '.join(exprs)})"
        for exprs in (_ORDINARY_TOKEN_EXPRS, _RANDOM_TOKEN_EXPRS)
    )
    return triples.selectExpr(
        f"stack(2, {ordinary}, false, {random}, true) AS (token, is_random)"
    )


def _index_trigrams(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's string index and the flat index of the trigram ending at it."""
    string_indices, positions = enumerate_repeats(ends - starts)
    codes = BYTE_TO_CODE[data[starts[string_indices] + positions]]
    context = [np.roll(codes, lag) * (positions >= lag) for lag in (2, 1)]
    return string_indices, np.ravel_multi_index([*context, codes], _TRIGRAM_SHAPE)


def _estimate_transition_probs(trigram_counts: np.ndarray) -> np.ndarray:
    """Estimate ``P(c | a, b)``, interpolated with the bigram, unigram and uniform distributions."""
    probs = 1 / _TRIGRAM_SHAPE[0]
    for counts in (
        trigram_counts.sum(axis=(0, 1)),
        trigram_counts.sum(axis=0),
        trigram_counts,
    ):
        totals = counts.sum(axis=-1, keepdims=True)
        smoothed_probs = (counts + _PRIOR_COUNT * probs) / (totals + _PRIOR_COUNT)
        probs = (1 - _MIN_BACKOFF) * smoothed_probs + _MIN_BACKOFF * probs
    return probs
