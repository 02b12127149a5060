"""Match tokenized text against a vocabulary of any size.

Vocabularies can grow with the data, so only their hash buckets, which are bounded in number, are
broadcast. Like a Bloom filter, this drops most tokens before any shuffle with no false negatives.
A subsequent exact join removes the few false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.text import span_text
from tallyrank.operators.text.tokens import count_by_key

SIEVE_BUCKETS = 2**20


def prefilter_by_vocabulary(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Keep rows whose ``word`` may be in ``vocabulary``, without shuffling ``tokens``."""
    buckets = vocabulary.select(_bucket("word").alias("_bucket")).distinct()
    return tokens.join(
        F.broadcast(buckets), _bucket("word") == F.col("_bucket"), "left_semi"
    )


def count_possible_phrases(
    texts: DataFrame, phrases: DataFrame, *keys: str
) -> DataFrame:
    """Return ``(*keys, phrase, cnt)`` for candidate phrase matches in ``texts.tokens``.

    A ``phrase`` is any number of space-separated tokens, and spans may overlap. A span is extracted
    only where a listed phrase of the same length could start. Join the result to ``phrases`` to
    remove false positives.
    """
    tokens = F.split("phrase", " ")
    signatures = phrases.select(tokens[0].alias("word"), F.size(tokens).alias("length"))
    # A list of n tokens has fewer than sqrt(2n) distinct phrase lengths.
    lengths = signatures.agg(F.collect_set("length")).scalar()
    signature_buckets = signatures.select(
        _bucket("word", "length").alias("_bucket")
    ).distinct()
    start_positions = (
        texts.select(*keys, "tokens", F.explode(lengths).alias("length"))
        .where("size(tokens) >= length")
        .withColumn(
            "start", F.explode(F.expr("sequence(1, size(tokens) - length + 1)"))
        )
        .withColumn(
            "_bucket", _bucket(F.element_at("tokens", F.col("start")), "length")
        )
        .join(F.broadcast(signature_buckets), "_bucket", "left_semi")
    )
    spans = start_positions.select(
        *keys, span_text("tokens", "start", "length").alias("word")
    )
    candidates = prefilter_by_vocabulary(
        spans, phrases.select(F.col("phrase").alias("word"))
    )
    return count_by_key(candidates, *keys, F.col("word").alias("phrase"))


def _bucket(*cols: Column | str) -> Column:
    return F.pmod(F.xxhash64(*cols), SIEVE_BUCKETS)
