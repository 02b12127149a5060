"""Link prediction based on common neighbours.

Each neighbour that a page shares with a candidate contributes a closeness of 1 / sqrt(d), where d
is that neighbour's degree. A candidate's score is the sum of these contributions, multiplied by its
*popularity* (in-degree plus one) raised to a learned weight.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.models.evaluation import Predictions, report_predictions
from tallyrank.operators.graph.numbering import (
    decode_endpoints,
    encode_endpoints,
    assign_page_numbers,
)
from tallyrank.operators.graph.pages import PageGraph, join_vertex_attributes
from tallyrank.operators.graph.shared_neighbours import find_most_similar_pages
from tallyrank.operators.sizing import size_tasks_for_rows
from tallyrank.operators.skew import HotKeys, fan_out, lookup
from tallyrank.sources.scratch import Workspace, materialize


def suggest_links(
    graph: PageGraph,
    size: int = 10,
    popularity_weight: float | None = None,
    examples_per_link: int = 8,
) -> DataFrame:
    """Return each page's top-scoring missing links as ``(page_key, place, target_key)``.

    Results are the exact top ``size`` among the page's two-hop neighbours. If ``popularity_weight``
    is not given, it is learned from about ``examples_per_link`` two-hop paths through each endpoint
    of every link.
    """
    with Workspace() as workspace, size_tasks_for_rows(graph.edges, cost=2):
        page_ids = workspace.keep(assign_page_numbers(graph, workspace))
        # Hash page keys rather than ids, so adding an unrelated page does not change the sample.
        hashes = {"forth": F.xxhash64("src", "dst"), "back": F.xxhash64("dst", "src")}
        edges = workspace.store(
            encode_endpoints(graph.simple_edges.withColumns(hashes), page_ids)
        )
        symmetrize_expr = (
            "stack(2, src, dst, forth, dst, src, back) AS (via, page, lot)"
        )
        neighbours = workspace.store(edges.selectExpr(symmetrize_expr).distinct())
        links = edges.select("src", "dst")
        in_degrees = workspace.store(
            links.groupBy("dst").count().toDF("page", "n_sources")
        )
        if popularity_weight is None:
            with Workspace() as scratch:
                paths = _sample_training_paths(
                    neighbours, links, in_degrees, examples_per_link, scratch
                )
                popularity_weight = learn_popularity_weight(paths)
        boost = F.pow(F.col("n_sources") + 1, popularity_weight).alias("boost")
        boosts = in_degrees.select("page", boost)
        excluded = links.toDF("page", "other")
        top_k = find_most_similar_pages(
            neighbours.drop("lot"), size, 0.5, boosts, excluded
        )
    decoded = decode_endpoints(
        top_k.selectExpr("page AS src", "place", "other AS dst"), page_ids
    )
    return decoded.toDF("page_key", "place", "target_key")


def learn_popularity_weight(paths: DataFrame) -> float:
    """Estimate the weight of popularity relative to closeness for predicting ``linked``.

    Bins the two-hop paths by both features and fits a logistic regression. To avoid label leakage,
    no path uses the link it predicts, and that link is excluded from its target's popularity. The
    weight is clipped to [0, 2], and is 0 if there are no positive examples.
    """
    closeness = F.expr("rint(10 * ln(closeness)) / 10")
    popularity = F.expr("rint(10 * log1p(n_sources - int(linked IS NOT NULL))) / 10")
    # Both features are log-scaled, so there are few bins to collect regardless of graph size.
    bins = (
        paths.groupBy(closeness, popularity)
        .agg(F.count("linked"), F.count("*"))
        .collect()
    )
    if not any(n_linked for *_, n_linked, _ in bins):
        return 0.0
    *features, n_linked, n_paths = np.array(sorted(bins)).T
    design = np.column_stack([np.ones(len(bins)), *features])
    _, closeness_coef, popularity_coef = _fit_logistic_regression(
        design, n_linked, n_paths
    )
    weight = popularity_coef / closeness_coef if closeness_coef > 0 else 0
    return round(float(np.clip(weight, 0, 2)), 3)


def _fit_logistic_regression(
    design: np.ndarray, successes: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by iteratively reweighted least squares (IRLS).

    A small ridge penalty keeps the coefficients finite under perfect separation.
    """
    prob = (successes + 0.5) / (trials + 1)
    for _ in range(25):
        weights = trials * prob * (1 - prob)
        response = weights * np.log(prob / (1 - prob)) + successes - trials * prob
        hessian = design.T @ (design * weights[:, None]) + np.eye(design.shape[1])
        coefficients = np.linalg.solve(hessian, design.T @ response)
        prob = 1 / (1 + np.exp(-np.clip(design @ coefficients, -30, 30)))
    return coefficients


def evaluate_suggestions(
    suggestions: DataFrame, graph: PageGraph, later: PageGraph
) -> Predictions:
    """Add ``was_added`` and report recall on the links added between existing pages."""
    added = later.simple_edges.join(graph.edges, ["src", "dst"], "left_anti")
    with size_tasks_for_rows(graph.edges, cost=2):
        new_links = materialize(
            join_vertex_attributes(
                materialize(added), graph.pages.select("page_key")
            ).selectExpr("src AS page_key", "dst AS target_key", "true AS was_added")
        )
        labelled = suggestions.join(
            new_links, ["page_key", "target_key"], "left"
        ).fillna(False)
        evaluated = materialize(labelled.select(*suggestions.columns, "was_added"))
    n_new = new_links.count()
    recall = evaluated.where("was_added").count() / n_new if n_new else None
    return report_predictions(evaluated, "share of later links suggested", recall)


def _sample_training_paths(
    neighbours: DataFrame,
    links: DataFrame,
    in_degrees: DataFrame,
    group_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Sample two-hop paths by pairing each page's neighbours within small random groups.

    Returns ``(closeness, n_sources, linked)``. A 64-bit mask of each page's link targets acts as a
    Bloom filter: an unset bit rules out a link, so only the few remaining paths are shuffled for
    the join with ``links``.
    """
    bitmasks = links.groupBy("src").agg(F.expr("bit_or(shiftleft(1L, int(dst % 64)))"))
    page_attrs = in_degrees.join(bitmasks.toDF("page", "marks"), "page", "full")
    with_degree = lookup(neighbours, neighbours.groupBy("via").count(), "via")
    group = F.pmod("lot", F.ceil(F.col("count") / group_size)).alias("group")
    enriched = HotKeys(neighbours, "page").join(
        with_degree.select("via", "count", group, "page"), page_attrs
    )
    groups = workspace.store(
        fan_out(enriched.fillna(0), "via", "group")
        .groupBy("via", "group", "count")
        .agg(F.expr("collect_list(struct(page, n_sources, marks)) AS members"))
        .selectExpr("1 / sqrt(count) AS closeness", "members")
    )
    paths = (
        groups.selectExpr("*", "explode(members) AS a")
        .selectExpr("closeness", "a.page AS src", "a.marks", "explode(members) AS b")
        .selectExpr("closeness", "src", "marks", "b.page AS dst", "b.n_sources")
        .where("src != dst")
    )
    may_be_linked = F.expr("bit_get(marks, int(dst % 64)) = 1")
    linked = links.withColumn("linked", F.lit(True))
    return (
        paths.where(may_be_linked)
        .join(linked, ["src", "dst"], "left")
        .unionByName(paths.where(~may_be_linked), allowMissingColumns=True)
        .select("closeness", "n_sources", "linked")
    )
