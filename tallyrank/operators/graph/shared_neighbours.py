"""Exact top-k shared-neighbour similarity that avoids enumerating all pairs of a hub's pages.

The input is ``(via, page)`` edges between numeric page ids, where ``via`` is the neighbour. The
similarity of two pages is the sum of ``degree ** -damping`` over their shared neighbours. The
formula is the same for every degree, but candidates are generated in two phases:

* Each page's profile holds a short list of its highest-degree neighbours, its *hubs*. Every other
  neighbour supplies its pages as a candidate list. A task aggregates those lists, adds the
  contribution of shared hubs and keeps the top k. The k-th score is the *threshold* (the ``bar``
  column) that any further candidate must reach.
* Pairs that share only profile hubs never appear in those lists. Such a pair is found at its
  lowest-degree shared hub, where only higher-degree hubs matter. Pages with the same higher-degree
  hubs form an *equivalence class*, so the highest-degree hub has a single class. Classes are scored
  in tiles of bounded size against those of the hub's pages that could reach their threshold.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions import kernels
from tallyrank.operators.ordering import top_per_group
from tallyrank.operators.sizing import bounded_tasks
from tallyrank.operators.skew import HotKeys, fan_out, lookup
from tallyrank.sources.scratch import Workspace, materialize

# Tuning parameters: these affect only the query plan, not the result.
NARROW_DEGREE = 64
HUBS_PER_PAGE = 32
TILE_SIDE = 4096
PAIRS_PER_BLOCK = 200_000

_BLOCKS_PER_TASK = 10
_CANDIDATES_PER_SORT = 1024


def find_most_similar_pages(
    edges: DataFrame,
    size: int,
    damping: float = 0.0,
    boosts: DataFrame | None = None,
    excluded: DataFrame | None = None,
    min_score: float = 0.0,
) -> DataFrame:
    """Return ``(page, place, other, score)`` for each page's ``size`` most similar pages.

    The score is the similarity times the other page's positive factor in ``(page, boost)``, rounded
    to nine decimals. Ties go to the smaller page id. Pairs below ``min_score`` and ``excluded``
    ``(page, other)`` pairs are skipped. ``edges`` must be materialized and deduplicated.
    """
    if excluded is None:
        excluded = edges.selectExpr("page", "page AS other").limit(0)
    with Workspace() as workspace:
        degrees = edges.groupBy("via").agg(F.count("*").alias("degree"))
        with_degree = workspace.store(lookup(edges, degrees, "via"))
        pages = workspace.store(
            _build_page_profiles(with_degree, boosts, excluded, size)
        )
        n_blocks = (
            1 + pages.agg(F.zeroifnull(F.sum("n_pairs"))).first()[0] // PAIRS_PER_BLOCK
        )
        with bounded_tasks(edges.sparkSession, n_blocks / _BLOCKS_PER_TASK):
            lists = _build_candidate_lists(with_degree, pages, workspace)
            scored = _select_top_list_candidates(
                lists, pages, excluded, n_blocks, size, damping
            )
            matches = workspace.store(
                scored.where(F.col("score") >= min_score), replacing=with_degree
            )
        thresholds = matches.groupBy("page").agg(
            F.expr(f"if(count(*) >= {size}, min(score), NULL) bar")
        )
        with_threshold = pages.join(thresholds, "page", "left").fillna(
            {"bar": float(min_score)}
        )
        candidates = (
            _select_top_hub_candidates(with_threshold, damping, workspace)
            .where("page != other")
            .join(excluded, ["page", "other"], "left_anti")
            .unionByName(matches)
            .groupBy("page", "other")
            .agg(F.max("score").alias("score"))
        )
        top_candidates = top_per_group(
            candidates, ["page"], [F.desc("score"), "other"], size
        )
        return materialize(top_candidates.select("page", "place", "other", "score"))


def _build_page_profiles(
    edges: DataFrame, boosts: DataFrame | None, excluded: DataFrame, size: int
) -> DataFrame:
    """Return each page's ``hubs``, ``boost`` and estimated pair count from non-hub neighbours.

    ``wanted`` is the number of candidates to fetch so that ``size`` remain after exclusions. If a
    page has more pairs than fit in a block, its candidates are partitioned into ``n_slices``.
    """
    shift_bits = f"int(ceil(log2(1 + zeroifnull(count) / {size + 1})))"
    hub = F.expr("struct(degree, via AS id)")
    high_degree = edges.where(F.col("degree") > NARROW_DEGREE).select(
        "page", hub.alias("hub")
    )
    top_hubs = top_per_group(high_degree, ["page"], [F.desc("hub")], HUBS_PER_PAGE)
    hubs = top_hubs.groupBy("page").agg(
        F.expr("sort_array(collect_list(hub), false) AS hubs"),
        F.expr("sum(hub.degree) AS in_hubs"),
    )
    profiles = (
        edges.groupBy("page")
        .agg(F.sum("degree").alias("in_all"))
        .join(hubs, "page", "left")
    )
    profiles = profiles.join(excluded.groupBy("page").count(), "page", "left")
    if boosts is None:
        profiles = profiles.withColumn("boost", F.lit(1.0))
    else:
        profiles = profiles.join(boosts, "page", "left")
    return profiles.selectExpr(
        "page",
        "coalesce(hubs, array()) AS hubs",
        "coalesce(boost, 1d) AS boost",
        f"shiftleft({size + 1}L, {shift_bits}) AS wanted",
        "in_all - zeroifnull(in_hubs) AS n_pairs",
        f"1 + n_pairs DIV {PAIRS_PER_BLOCK} AS n_slices",
    )


def _build_candidate_lists(
    edges: DataFrame, pages: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``(degree, asker, members)``: each query page's candidates per shared neighbour.

    Only neighbours missing from at least one of the two pages' hub lists are included.
    """
    member = (
        "struct(page, n_slices, boost, size(hubs) AS n_hubs, hubs.id AS hubs) AS member"
    )
    enriched = lookup(edges, pages.selectExpr("page", member), "page")
    low_degree_lists = (
        fan_out(enriched.where(F.col("degree") <= NARROW_DEGREE), "via")
        .groupBy("via", "degree")
        .agg(F.collect_list("member").alias("members"))
        .selectExpr("degree", "explode(members) AS asker", "members")
    )
    high_degree = enriched.where(F.col("degree") > NARROW_DEGREE)
    is_hub = "array_contains(member.hubs, via)"
    non_hub = workspace.store(
        high_degree.where(f"NOT {is_hub}").selectExpr("via", "member AS loose")
    )
    if non_hub.isEmpty():
        return low_degree_lists
    joined = HotKeys(edges, "via", min_rows=TILE_SIDE).join(
        high_degree, non_hub, spread=True
    )
    pair_expr = f"stack(2, member, loose, true, loose, member, {is_hub}) AS (asker, other, is_new)"
    pairs = joined.selectExpr("degree", pair_expr).where("is_new")
    return low_degree_lists.union(pairs.selectExpr("degree", "asker", "array(other)"))


def _select_top_list_candidates(
    candidate_lists: DataFrame,
    pages: DataFrame,
    excluded: DataFrame,
    n_blocks: int,
    size: int,
    damping: float,
) -> DataFrame:
    """Return the exact top ``(page, other, score)`` rows for each slice of each page.

    ``candidate_lists`` is the output of `_build_candidate_lists`.
    """
    slices = "array_distinct(transform(members, m -> m.page % n_slices))"
    slice_members = "filter(members, m -> m.page % n_slices = slice)"
    blocked_candidates = (
        candidate_lists.select("degree", "asker.page", "asker.n_slices", "members")
        .withColumn("slice", F.expr(f"explode(if(n_slices = 1, array(0L), {slices}))"))
        .withColumn("members", F.expr(f"if(n_slices = 1, members, {slice_members})"))
        .selectExpr(
            f"(page + slice) % {n_blocks} AS block",
            "page",
            "degree",
            "members.page AS others",
            "members.boost AS boosts",
            "CAST(members.n_hubs AS array<smallint>) AS n_hubs",
            "flatten(members.hubs) AS hubs",
        )
    )
    sliced_pages = pages.where("n_slices > 1").select("page", "n_slices")
    exclusions = lookup(excluded, sliced_pages, "page", "left").selectExpr(
        "page", "other", "other % coalesce(n_slices, 1L) AS slice"
    )
    page_metadata = (
        pages.selectExpr("page", "hubs", "explode(sequence(0L, n_slices - 1)) AS slice")
        .unionByName(exclusions, allowMissingColumns=True)
        .selectExpr(f"(page + slice) % {n_blocks} AS block", "page", "hubs", "other")
    )
    return (
        blocked_candidates.groupBy("block")
        .cogroup(page_metadata.groupBy("block"))
        .applyInArrow(
            lambda lists, metadata: kernels.top_k_in_lists(
                lists, metadata, size, damping
            ),
            "page bigint, other bigint, score double",
        )
    )


def _select_top_hub_candidates(
    pages: DataFrame, damping: float, workspace: Workspace
) -> DataFrame:
    """Return each page's top candidates per hub, scored on that hub and higher-degree shared hubs.

    The pages of a large hub are grouped into tiers by boost, so most classes can skip most tiles.
    """
    page_hubs = workspace.store(
        pages.selectExpr("*", "posexplode(hubs) AS (index, hub)")
        .withColumn("hubs", F.slice("hubs", 1, F.col("index") + 1))
        .selectExpr(
            "hub.id AS via",
            f"if(hub.degree > {TILE_SIDE}, floor(2 * log2(boost)), 0) AS tier",
            "xxhash64(hubs) AS class",
            *("page", "boost", "hubs", "wanted", "bar"),
        )
    )
    key = ["via", "class", "wanted"]
    hot_hubs = HotKeys(page_hubs, "via")
    classes = page_hubs.groupBy(*key, "hubs").agg(F.min("bar").alias("bar"))
    tiers = page_hubs.groupBy("via", "tier").agg(
        F.max("boost").alias("boost"),
        F.expr(f"ceil(count(*) / {TILE_SIDE}) AS n_columns"),
    )
    upper_bound = (
        f"aggregate(hubs, 0d, (total, hub) -> total + pow(hub.degree, {-damping}d))"
    )
    eligible = workspace.store(
        hot_hubs.join(classes, tiers).where(
            f"{upper_bound} * boost >= bar - {kernels.SCORE_TOLERANCE}"
        )
    )
    grids = eligible.groupBy("via", "tier").agg(
        F.max("n_columns").alias("n_columns"),
        F.expr(f"ceil(count(*) / {TILE_SIDE}) AS n_rows"),
    )
    hot_tiers = HotKeys(page_hubs, ["via", "tier"])
    queries = hot_tiers.join(eligible.drop("n_columns"), grids).selectExpr(
        "*",
        "pmod(class, n_rows) AS row",
        "explode(sequence(0L, n_columns - 1)) AS column",
    )
    candidates = hot_tiers.join(
        page_hubs.drop("class", "wanted", "bar"), grids
    ).selectExpr(
        "*",
        "explode(sequence(0L, n_rows - 1)) AS row",
        "pmod(xxhash64(page), n_columns) AS column",
    )
    tile_key = ["via", "tier", "row", "column"]
    scored = (
        fan_out(queries.unionByName(candidates, allowMissingColumns=True), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(
            lambda rows: kernels.top_k_in_tile(rows, damping),
            "via bigint, class bigint, wanted bigint, other bigint, score double",
        )
    )
    salt = F.pmod(F.xxhash64("other"), F.ceil(F.col("wanted") / _CANDIDATES_PER_SORT))
    place = F.row_number().over(
        Window.partitionBy(*key, salt).orderBy(F.desc("score"), "other")
    )
    top_candidates = scored.withColumn("place", place).where("place <= wanted")
    page_candidates = lookup(page_hubs.select("page", "bar", *key), top_candidates, key)
    return page_candidates.where("score >= bar").select("page", "other", "score")
