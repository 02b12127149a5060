"""A calibrated quality classifier using kernel ridge regression on random Fourier features.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over text statistics
with an inner product. The ridge fit then needs only the normal equations, which are summed per
partition. They are accumulated per fold, so each labelled text can also be given an out-of-fold
score. Isotonic regression calibrates those scores into probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.calibration import Calibration
from tallyrank.llm.documents import clean_labels, select_texts
from tallyrank.llm.tasks import (
    to_list_column,
    map_texts,
    to_matrix,
    sum_over_partitions,
)
from tallyrank.llm.text_statistics import STATISTICS, text_statistics
from tallyrank.sources.scratch import materialize, temporary_table

_N_FOLDS = 5

# Limits how much standardisation amplifies statistics that are near-constant in the training set.
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner products approximate a Gaussian kernel on standardised statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, size: int, bandwidth: float, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(stddevs), size)) / (
            bandwidth * stddevs[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, size))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier, reusable across DataFrames."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` per `document_statistics` row. Texts without words score 0."""
        has_words = F.get("statistics", STATISTICS.index("log_words")) > 0
        score = self.calibration.of(
            _ridge_score(self.features, self.weights[None], F.lit(0))
        )
        return statistics.select(
            "doc_id", F.when(has_words, score).otherwise(0.0).alias("score")
        )


def score_quality(documents: DataFrame, labels: DataFrame, **fit_kwargs) -> DataFrame:
    """Train on all ``(doc_id, label)`` rows and return ``(doc_id, score)`` for each document.

    The score is the probability of label 1. It depends only on the full text, so identical texts
    score the same. Null, empty and blank texts score 0. Without usable labels, all other texts
    score 0.5.

    Returns one row per input row, including duplicates and rows with a null id. Other columns are
    ignored, and empty input gives empty output. ``fit_kwargs`` are passed to `fit_quality_model`.
    """
    statistics = materialize(document_statistics(documents))
    return fit_quality_model(statistics, labels, **fit_kwargs).score(statistics)


def document_statistics(documents: DataFrame) -> DataFrame:
    """Compute ``(doc_id, statistics)``. This is the classifier's only pass over the texts."""

    def compute_statistics(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "statistics": to_list_column(text_statistics(batch["text"])),
        }

    return map_texts(
        select_texts(documents),
        compute_statistics,
        "doc_id bigint, statistics array<double>",
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    bandwidth: float = 6.0,
    penalty: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Fit on every labelled row. ``bandwidth`` is the kernel's width in standard deviations."""
    # Duplicates have identical statistics and hash to the same fold, preventing label leakage.
    fold = F.pmod(F.xxhash64("statistics"), _N_FOLDS).alias("fold")
    labelled = statistics.join(clean_labels(labels), "doc_id").select(
        "statistics", "label", fold
    )
    with temporary_table(labelled) as examples:
        stddevs = [F.stddev_pop(F.get("statistics", i)) for i in range(len(STATISTICS))]
        base_rate, *stddevs = examples.agg(F.avg("label"), *stddevs).fillna(0).first()
        stddevs = np.maximum(stddevs, _MIN_STDDEV)
        features = FourierFeatures.draw(stddevs, n_features, bandwidth, seed)
        equations = _normal_equations(examples, features, base_rate)
        total = equations.sum(axis=0)
        oof_weights = np.array(
            [_solve_ridge(total - held_out, penalty) for held_out in equations]
        )
        scored = examples.withColumn(
            "score", _ridge_score(features, oof_weights, F.col("fold"))
        )
        return QualityModel(
            features, _solve_ridge(total, penalty), Calibration.fit(scored, -1.5, 1.5)
        )


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, base_rate: float
) -> np.ndarray:
    """Compute ``Z'[Z | y]`` per fold. Centring y gives out-of-distribution texts the base rate."""
    size = len(features.phases)

    def compute_batch_equations(batch: pa.RecordBatch) -> np.ndarray:
        targets = batch["label"].to_numpy() - base_rate
        folds = batch["fold"].to_numpy()
        augmented = np.column_stack([features(to_matrix(batch["statistics"])), targets])
        fold_matrices = (augmented[folds == fold] for fold in range(_N_FOLDS))
        return np.array([matrix[:, :size].T @ matrix for matrix in fold_matrices])

    return sum_over_partitions(
        examples, compute_batch_equations, (_N_FOLDS, size, size + 1)
    )


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _ridge_score(
    features: FourierFeatures, weights: np.ndarray, model_index: Column
) -> Column:
    """Score each row using the row of ``weights`` selected by ``model_index``."""

    @F.arrow_udf("double")
    def score(statistics: pa.Array, indices: pa.Array) -> pa.Array:
        return pa.array(
            (features(to_matrix(statistics)) * weights[indices.to_numpy()]).sum(axis=1)
        )

    return score("statistics", model_index)
