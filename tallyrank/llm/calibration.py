"""Isotonic calibration: map any score that increases with the label to a probability."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GRID_STEPS = 5000


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear mapping from ``scores`` to ``probabilities``."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, low: float, high: float) -> "Calibration":
        """Fit on all ``(score, label)`` rows, aggregated into bins between ``low`` and ``high``."""
        score_bin = F.width_bucket("score", F.lit(low), F.lit(high), _GRID_STEPS)
        bin_totals = examples.groupBy(score_bin).agg(
            F.count("*"), F.sum("score"), F.sum("label")
        )
        return cls.pooled(row[1:] for row in sorted(bin_totals.collect()))

    @classmethod
    def pooled(cls, bins: Iterable[tuple[float, float, float]]) -> "Calibration":
        """Fit by pooling adjacent violators (PAVA) in ``(count, score sum, label sum)`` bins.

        Bins must be in ascending score order. With no bins, every score maps to 0.5.
        """
        blocks: list[np.ndarray] = []
        for bin_totals in bins:
            block = np.array(bin_totals, float)
            while blocks and blocks[-1][2] * block[0] > block[2] * blocks[-1][0]:
                block += blocks.pop()
            blocks.append(block)
        counts, score_sums, label_sums = np.array(blocks or [(1, 0, 0.5)]).T
        return cls(score_sums / counts, label_sums / counts)

    def of(self, score: Column | str) -> Column:
        """Return the calibrated probability for a score column."""

        @F.arrow_udf("double")
        def probability(scores: pa.Array) -> pa.Array:
            return pa.array(np.interp(scores, self.scores, self.probabilities))

        return probability(score)
