"""Toxicity scoring by the per-word log-likelihood ratio of toxic and non-toxic Kneser-Ney models.

Most of a toxic text is ordinary language, so the toxic model is interpolated with the non-toxic
one. This limits the effect of harmless text on an insult to dilution. Spark counts the n-grams;
the models are bounded in size and broadcast, so scoring takes one pass without a shuffle.
"""

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.calibration import Calibration
from tallyrank.llm.documents import bounded_sample, clean_labels, select_texts
from tallyrank.llm.kneser_ney import ClassModels, distinct_bigrams, fit_class_models
from tallyrank.llm.tasks import map_texts
from tallyrank.sources.scratch import temporary_table

# Hold out one in this many training texts to calibrate scores from models fitted on the rest.
_CALIBRATION_MODULUS = 4

# Pseudo-count of neutral words added to each text's length, to stabilise the ratio of short texts.
_NEUTRAL_WORDS = 10


@dataclass(frozen=True)
class _LikelihoodRatioScorer:
    """Scores texts with per-class ``models``; ``toxic_share`` is the toxic mixture weight."""

    models: Broadcast
    toxic_share: float

    def ratios(self, documents: DataFrame, keep_col: str) -> DataFrame:
        """Return the integer column ``keep_col``, then each text's ``ratio`` and ``n_bigrams``."""

        def score_batch(batch: pa.RecordBatch) -> dict:
            bigrams = distinct_bigrams(batch["text"])
            models = ClassModels.from_tuples(self.models.value)
            p_nontoxic, p_toxic = models.probabilities(bigrams.values).T.astype(float)
            p_mixture = self.toxic_share * p_toxic + (1 - self.toxic_share) * p_nontoxic
            totals = np.bincount(
                bigrams.owners, np.log(p_mixture / p_nontoxic), len(batch)
            )
            ratios = totals / (bigrams.sizes + _NEUTRAL_WORDS)
            return {
                keep_col: batch[keep_col],
                "ratio": ratios,
                "n_bigrams": bigrams.sizes,
            }

        return map_texts(
            documents, score_batch, f"{keep_col} bigint, ratio double, n_bigrams bigint"
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier, reusable across DataFrames."""

    contrast: _LikelihoodRatioScorer
    calibration: Calibration

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, log_ratio)``: the toxicity probability and uncalibrated ratio.

        There is one output row per input row, including duplicates and null ids. The score depends
        only on the full text, so identical texts score the same. Null texts and texts without words
        score 0. Other columns are ignored, and empty input produces no rows.
        """
        score = F.when(F.col("n_bigrams") > 0, self.calibration.of("ratio")).otherwise(
            0.0
        )
        ratios = self.contrast.ratios(select_texts(documents), "doc_id")
        return ratios.select(
            "doc_id", score.alias("score"), F.col("ratio").alias("log_ratio")
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 200_000,
    toxic_share: float = 0.005,
    **model_options,
) -> ToxicityModel:
    """Fit on at most ``max_documents`` documents labelled in ``(doc_id, label)``; 1 means toxic.

    Identical texts are deduplicated and take the majority label. If either class has no examples,
    all texts with words get the same score, which is 0.5 if there are no examples at all.
    ``model_options`` are passed to `fit_class_models`.
    """
    sampled = bounded_sample(documents, clean_labels(labels), max_documents)
    deduped = sampled.groupBy("text").agg(
        F.round(F.avg("label")).cast("bigint").alias("label")
    )

    def fit_scorer(examples: DataFrame) -> _LikelihoodRatioScorer:
        # Plain tuples can be unpickled on executors that lack this package.
        models = astuple(fit_class_models(examples, **model_options))
        return _LikelihoodRatioScorer(
            documents.sparkSession.sparkContext.broadcast(models), toxic_share
        )

    with temporary_table(deduped) as examples:
        is_holdout = F.pmod(F.xxhash64("text"), _CALIBRATION_MODULUS) == 0
        ratios = fit_scorer(examples.where(~is_holdout)).ratios(
            examples.where(is_holdout), "label"
        )
        calibration = Calibration.fit(
            ratios.selectExpr("ratio AS score", "label"), -0.05, 0.2
        )
        return ToxicityModel(fit_scorer(examples), calibration)
