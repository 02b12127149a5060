"""A bigram language model with interpolated Kneser-Ney smoothing."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators.skew import HotKeys
from tallyrank.operators.text.pairs import join_word_attributes
from tallyrank.operators.text.tokens import extract_bigrams, count_by_key
from tallyrank.sources.tables import require_path_absent, write_table

_PROBABILITY_EXPR = "greatest(cnt - discount, 0) / total + backoff * continuation"


@dataclass(frozen=True)
class PairModel:
    """A bigram model, persisted as three tables, that can score any pair of words.

    ``pairs`` holds the observed bigram counts. ``contexts`` holds each first word's ``backoff``
    weight, the probability mass reserved by discounting. ``continuations`` distributes that mass
    over second words in proportion to the number of distinct words they follow.
    """

    pairs: DataFrame
    contexts: DataFrame
    continuations: DataFrame

    @classmethod
    def fit(cls, lines: DataFrame, path: str, discount: float = 0.75) -> "PairModel":
        """Fit the model on a corpus and write it to ``path``, which must not already exist."""
        if not 0 <= discount <= 1:
            raise ValueError(f"discount must lie between 0 and 1, not {discount}")
        require_path_absent(lines.sparkSession, path)
        counts = count_by_key(extract_bigrams(lines), "first_word", "second_word")
        pairs = write_table(counts, f"{path}/pairs")
        contexts = pairs.groupBy("first_word").agg(
            F.sum("cnt").alias("total"),
            F.lit(float(discount)).alias("discount"),
            (discount * F.count("*") / F.sum("cnt")).alias("backoff"),
        )
        continuations = pairs.groupBy("second_word").agg(
            (F.count("*") / pairs.agg(F.count("*")).scalar()).alias("continuation")
        )
        return cls(
            pairs,
            write_table(contexts, f"{path}/contexts"),
            write_table(continuations, f"{path}/continuations"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PairModel":
        return cls(
            *(spark.read.parquet(f"{path}/{table.name}") for table in fields(cls))
        )

    def seen_pairs(self) -> DataFrame:
        """Score the bigrams observed in training.

        Returns ``(first_word, second_word, cnt, backoff, continuation, probability)``.
        """
        return join_word_attributes(
            self.pairs, self.contexts, self.continuations
        ).selectExpr(
            *self.pairs.columns,
            "backoff",
            "continuation",
            f"{_PROBABILITY_EXPR} AS probability",
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``probability`` to distinct ``(first_word, second_word)`` rows, seen or unseen.

        An unknown first word backs off entirely. An unknown second word has probability 0.
        """
        joined = pairs.join(self.pairs, ["first_word", "second_word"], "left")
        for join_key, stats in (
            ("first_word", self.contexts),
            ("second_word", self.continuations),
        ):
            joined = HotKeys(pairs, join_key).join(joined, stats, "left")
        defaults = {
            "cnt": 0,
            "total": 1,
            "discount": 0.0,
            "backoff": 1.0,
            "continuation": 0.0,
        }
        return joined.fillna(defaults).selectExpr(
            *pairs.columns, f"{_PROBABILITY_EXPR} AS probability"
        )
