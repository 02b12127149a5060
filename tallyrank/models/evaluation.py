"""Model predictions and their evaluation metrics on held-out data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Predictions:
    """Prediction rows with an evaluation metric.

    ``measure`` is the metric name. ``quality`` is its value, or None if there was no test data.
    """

    rows: DataFrame
    measure: str
    quality: float | None


def report_predictions(
    rows: DataFrame, measure: str, quality: float | None
) -> Predictions:
    _log.info("%s: %s", measure, quality)
    return Predictions(rows, measure, quality)


def area_under_curve(scored: DataFrame, label: str) -> float | None:
    """Compute the ROC AUC of ``score`` against a boolean label column, counting ties as half.

    Scores lie between 0 and 1 and are rounded to five decimals, which bounds the number of rows in
    the unpartitioned window.
    """
    bins = scored.groupBy(F.round("score", 5).alias("level")).agg(
        F.count_if(label).cast("double").alias("n_true"),
        F.count_if(~F.col(label)).alias("n_false"),
    )
    negatives_below = (
        F.sum("n_false").over(Window.orderBy("level")) - F.col("n_false") / 2
    )
    concordant = bins.withColumn("n_wins", F.col("n_true") * negatives_below)
    return concordant.selectExpr(
        "try_divide(sum(n_wins), sum(n_true) * sum(n_false))"
    ).first()[0]
