"""Naive Bayes with the model stored as a DataFrame, so it scales to any number of features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.operators.skew import lookup, join_skewed_lookup
from tallyrank.sources.scratch import materialize


def leave_one_out_scores(
    features: DataFrame, labels: DataFrame, smoothing: float
) -> DataFrame:
    """Return ``(item, candidate, score)`` with each label's unnormalized log-probability.

    ``features`` is ``(item, feature, weight)``; features must be nonempty and unique per item.
    ``labels`` is ``(item, label)`` for every item to score; null labels are excluded from training.

    The model consists of counts, so subtracting an item's own counts gives exactly the model
    trained without it. Leave-one-out scoring therefore needs only a single fit. Each feature gets
    ``smoothing`` pseudocounts, split across labels in proportion to their total feature counts. A
    feature never seen with a label then contributes nothing to its score and needs no row.
    """
    item_sizes = features.groupBy("item").agg(F.count("*").alias("size"))
    items = materialize(labels.join(item_sizes, "item", "left").fillna({"size": 0}))
    labelled = items.where("label IS NOT NULL")
    label_sizes = labelled.groupBy(F.col("label").alias("candidate")).agg(
        F.sum("size").alias("label_size")
    )
    total_size = labelled.agg(F.sum("size")).first()[0] or 0

    # Give every item an empty sentinel feature, which joins it to all labels and carries the prior.
    observed = lookup(features, items, "item", "left").unionByName(
        items.selectExpr("*", "'' AS feature", "1d AS weight")
    )
    counts = materialize(
        observed.groupBy("feature", F.col("label").alias("candidate")).count()
    )
    n_items = F.sum("count").over(Window.partitionBy("feature"))
    with_totals = lookup(counts, label_sizes, "candidate", "left").withColumn(
        "n_items", n_items
    )
    model = materialize(with_totals.dropna(subset=["feature", "candidate"]))
    held_out = (
        join_skewed_lookup(observed, model, "feature", "n_items")
        .withColumn("own", F.expr("int(label <=> candidate)"))
        .where("count > own")
    )
    label_share = F.expr(
        f"(label_size - own * size) / ({total_size} - if(label IS NULL, 0, size))"
    )
    log_likelihood = F.col("weight") * F.log1p(
        F.expr("count - own") / (smoothing * label_share)
    )
    log_term = F.when(F.col("feature") == "", F.expr("ln(count - own)")).otherwise(
        log_likelihood
    )
    return held_out.groupBy("item", "candidate").agg(F.sum(log_term).alias("score"))
