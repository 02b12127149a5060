"""Word and n-gram frequencies. Duplicate lines are counted each time; null lines are ignored."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.functions import text
from tallyrank.functions.grams import (
    PARTS_SCHEMA,
    TOTALS_SCHEMA,
    add_counts,
    gram_counts,
)
from tallyrank.operators.ordering import most_frequent, with_running_totals
from tallyrank.operators.sizing import size_tasks_for_text, text_tasks
from tallyrank.operators.skew import HotKeys, fan_out
from tallyrank.operators.text.tokens import (
    boundary_tokens,
    count_by_key,
    whitespace_tokens,
    word_pairs,
)
from tallyrank.sources.scratch import materialize

# Sample one in this many lines to detect hot n-gram prefixes. Affects the plan, not the result.
_LINES_PER_SAMPLED = 1000


def word_count(lines: DataFrame) -> DataFrame:
    """Return ``(word, cnt)`` for each word, preserving case and punctuation."""
    return count_by_key(whitespace_tokens(lines), "word")


def word_pair_count(lines: DataFrame) -> DataFrame:
    """Return ``(pair, cnt)`` for each bigram within a line."""
    return count_by_key(word_pairs(lines), "pair")


def boundary_token_count(lines: DataFrame) -> DataFrame:
    """Return ``(word, is_word, cnt)``, counting words and punctuation as separate tokens."""
    counts = count_by_key(boundary_tokens(lines), "word")
    return counts.select("word", text.is_word_token("word").alias("is_word"), "cnt")


def word_ngram_count(
    lines: DataFrame, lengths: Sequence[int] = (3, 4, 5), min_count: int = 2
) -> DataFrame:
    """Return ``(gram, n_words, cnt)`` for within-line n-grams seen at least ``min_count`` times.

    Most n-grams occur once, so map-side aggregation saves little. Instead, each position emits
    only its longest n-gram, partitioned by its shortest (the ``head``), and all lengths are counted
    after the shuffle (Berberich and Bedathur, 2013). Hot keys still use map-side aggregation.
    """
    lengths = sorted(set(lengths))
    with size_tasks_for_text(lines, "line", cost=len(lengths) / 2):
        sample = _spans(lines.sample(1 / _LINES_PER_SAMPLED, seed=0), lengths)
        head_counts = count_by_key(sample, "head").withColumn(
            "cnt", F.col("cnt") * _LINES_PER_SAMPLED
        )
        spans = _spans(lines, lengths)
        is_hot = HotKeys(head_counts, "head", "cnt").is_hot
        non_hot_spans = spans if is_hot is None else spans.where(~is_hot)
        counts = _count_prefixes(fan_out(non_hot_spans, "head"), lengths)
        if is_hot is not None:
            counts = counts.union(_count_prefixes(spans.where(is_hot), lengths))
        return materialize(counts.where(F.col("cnt") >= min_count))


def _spans(lines: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return ``(head, tail)`` per position: the shortest n-gram and the rest of the longest."""
    head_length = lengths[0]
    tail_length = lengths[-1] - lengths[0]
    starts_expr = f"if(size(words) >= {head_length}, sequence(1, size(words) - {head_length} + 1), NULL)"
    return (
        lines.select(text.words("line").alias("words"))
        .withColumn("start", F.explode(F.expr(starts_expr)))
        .select(
            text.span_text("words", "start", head_length).alias("head"),
            text.span_text("words", F.col("start") + head_length, tail_length).alias(
                "tail"
            ),
        )
    )


def _count_prefixes(spans: DataFrame, lengths: Sequence[int]) -> DataFrame:
    def truncate_tail(n_words: int) -> Column:
        return F.substring_index("tail", " ", n_words)

    tail_lengths = [length - lengths[0] for length in lengths[1:]]
    suffixes = F.array(
        F.lit(""),
        *(
            F.when(truncate_tail(n - 1) != F.col("tail"), truncate_tail(n))
            for n in tail_lengths
        ),
    )
    ngrams = spans.select("head", F.posexplode(suffixes).alias("index", "ending"))
    return count_by_key(
        ngrams.where("ending IS NOT NULL"), "head", "index", "ending"
    ).select(
        F.expr("concat_ws(' ', head, nullif(ending, '')) AS gram"),
        F.lit(lengths)[F.col("index")].alias("n_words"),
        "cnt",
    )


def folded_word_count(lines: DataFrame) -> DataFrame:
    """Return ``(term, cnt, n_spellings, top_spelling)``, ignoring case and punctuation."""
    spelling_counts = count_by_key(
        lines.select(F.explode(text.extract_word_tokens("line")).alias("spelling")),
        "spelling",
    )
    return spelling_counts.groupBy(F.lower("spelling").alias("term")).agg(
        F.sum("cnt").alias("cnt"),
        F.count("*").alias("n_spellings"),
        most_frequent("spelling", "cnt").alias("top_spelling"),
    )


def word_frequency_ranks(counts: DataFrame) -> DataFrame:
    """Add the frequency rank (``place``) and cumulative corpus coverage to each ``(word, cnt)``."""
    counts = materialize(counts)
    n_words = counts.agg(F.sum("cnt")).scalar()
    sort_keys = [F.desc("cnt"), "word"]
    ranked = with_running_totals(
        counts, sort_keys, place=F.lit(1), running_cnt=F.col("cnt")
    )
    return ranked.withColumn("coverage", F.col("running_cnt") / n_words)


def document_counts_by_language(documents: DataFrame) -> DataFrame:
    """Return ``(lang, gram, n_words, cnt, n_docs)`` for words and bigrams in ``(lang, text)`` rows.

    Tasks aggregate batches of whole documents, so ``n_docs`` is additive and needs no extra shuffle.
    The partial counts, mostly rare bigrams, are shuffled in batches to as many partitions as needed.
    """
    texts = documents.where("text IS NOT NULL").select(
        F.coalesce("lang", F.lit("unknown")).alias("lang"),
        F.make_valid_utf8("text").alias("text"),
    )
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, text_tasks(documents, "text", cost=0.5))
    counts = (
        texts.mapInArrow(partial(gram_counts, n_shares=n_partitions), PARTS_SCHEMA)
        .repartitionById(n_partitions, "share")
        .groupBy("share", "lang")
        .applyInArrow(add_counts, TOTALS_SCHEMA)
    )
    n_words = F.when(F.col("gram").contains(" "), 2).otherwise(1)
    return counts.select("lang", "gram", n_words.alias("n_words"), "cnt", "n_docs")
