"""Classifiers that fill gaps in manually curated labels: file genres and title list membership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.text import has_word, terms
from tallyrank.functions.titles import page_key
from tallyrank.models.evaluation import (
    Predictions,
    area_under_curve,
    report_predictions,
)
from tallyrank.models.naive_bayes import leave_one_out_scores
from tallyrank.operators.graph.pages import mark_listed, merge_pages
from tallyrank.operators.ordering import order_by_score, first_per_group
from tallyrank.operators.sizing import size_tasks_for_rows, size_tasks_for_text
from tallyrank.operators.skew import HotKeys
from tallyrank.sources.scratch import Workspace, materialize


def classify_file_genre(
    lines: DataFrame, files: DataFrame, smoothing: float = 3
) -> Predictions:
    """Predict genres from terms, returning ``(file_id, genre, predicted_genre)``.

    Files without words are omitted. Terms are deduplicated per file, so neither redelivered lines
    nor one huge file can bias the model. No prediction depends on the file's own label, so the
    accuracy is a held-out estimate.
    """
    file_terms = materialize(
        lines.where(has_word("line"))
        .select(
            F.col("file_id").alias("item"),
            F.explode_outer(terms("line")).alias("feature"),
        )
        .distinct()
    )
    genres = files.selectExpr("file_id AS item", "genre AS label")
    labels = materialize(
        file_terms.select("item").distinct().join(genres, "item", "left")
    )
    features = file_terms.dropna().withColumn("weight", F.lit(1.0))
    with size_tasks_for_rows(file_terms):
        scores = materialize(leave_one_out_scores(features, labels, smoothing))
    top_candidates = first_per_group(
        scores, ["item"], order_by_score("score", "candidate")
    )
    predictions = materialize(
        labels.join(top_candidates, "item", "left").selectExpr(
            "item AS file_id", "label AS genre", "candidate AS predicted_genre"
        )
    )
    accuracy = predictions.selectExpr("avg(int(genre = predicted_genre))").first()[0]
    return report_predictions(predictions, "held-out accuracy", accuracy)


def suggest_list_members(
    articles: DataFrame, titles: DataFrame, smoothing: float = 10
) -> Predictions:
    """Return ``(page_key, title, is_listed, score)``, scoring similarity to the listed pages.

    No score depends on whether the page itself is listed, so unlisted pages that score near 1
    are likely omissions from the list.
    """
    pages = materialize(mark_listed(merge_pages(articles), titles))
    labels = pages.selectExpr("page_key AS item", "is_listed AS label")
    hot_keys = HotKeys(
        pages.withColumnRenamed("page_key", "item"), "item", "n_articles"
    )
    with Workspace() as workspace, size_tasks_for_text(articles, "body"):
        features = workspace.store(
            _page_features(articles, hot_keys), bucket_by=["item"]
        )
        class_scores = materialize(
            leave_one_out_scores(features, labels, smoothing)
            .groupBy(F.col("item").alias("page_key"))
            .agg(
                F.expr("max(score) FILTER (WHERE candidate) AS listed"),
                F.expr("max(score) FILTER (WHERE NOT candidate) AS unlisted"),
            )
        )
    score = (
        F.when(F.isnull("listed"), 0.0)
        .when(F.isnull("unlisted"), 1.0)
        .otherwise(F.expr("1 / (1 + exp(unlisted - listed))"))
    )
    joined = pages.join(class_scores, "page_key", "left")
    scored = materialize(
        joined.select("page_key", "title", "is_listed", score.alias("score"))
    )
    return report_predictions(
        scored, "held-out area under the curve", area_under_curve(scored, "is_listed")
    )


def _page_features(articles: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Extract each page's title and body terms, length-normalised so long bodies do not dominate.

    Articles are co-located by page before tokenizing, as texts are far smaller than exploded terms.
    """
    texts = articles.where("title != ''").select(
        page_key("title").alias("item"), "title", "body"
    )
    fields = hot_keys.gathered(texts).selectExpr(
        "item", "stack(2, 't:', title, 'b:', body) AS (tag, text)"
    )
    tagged = (
        fields.withColumn("terms", F.array_distinct(terms("text")))
        .selectExpr(
            "item", "tag", "explode_outer(terms) AS term", "size(terms) AS n_terms"
        )
        .where("term IS NOT NULL")
    )
    return tagged.groupBy("item", F.concat("tag", "term").alias("feature")).agg(
        F.expr("1 / sqrt(min(n_terms)) AS weight")
    )
