"""Mix sources to target weights with hierarchical token budgets, using only built-in functions.

Documents are grouped into a tree, by default domain > language > source, and the token budget is
allocated top-down by weight. Budget that a branch cannot fill is redistributed to its siblings, and
returns to the parent level only when all siblings are exhausted. Each leaf is then read as a stream
of epochs, each in its own seeded order, until its budget is reached.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.llm.documents import deduplicate_by_key
from tallyrank.llm.tasks import find_hot_keys
from tallyrank.operators.skew import get_shuffle_partitions
from tallyrank.sources.scratch import materialize

_RANGES_PER_PARTITION = 4
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    ``weights`` maps a path from the root, such as ``("web", "en")``, to its weight relative to its
    siblings. In a path, ``"*"`` is a wildcard and None matches null; the path with fewer wildcards
    takes precedence. Unlisted branches default to weight 1, and a weight of 0 excludes a branch.
    ``total_tokens`` defaults to the size of the corpus. No leaf is read more than ``max_epochs``
    times, so a larger budget is only partially filled.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    total_tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0
    levels: Sequence[str] = ("domain", "lang", "source")

    def __post_init__(self):
        if any(not 0 < len(path) <= len(self.levels) for path in self.weights):
            raise ValueError(
                f"a weight's path must name a prefix of {tuple(self.levels)}"
            )
        if not all(0 <= weight < float("inf") for weight in self.weights.values()):
            raise ValueError("weights must be finite and not negative")
        if self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "a mix needs at least one epoch and a budget that is not negative"
            )


def mix_sources(
    documents: DataFrame, recipe: Recipe, token_count: Column | None = None
) -> DataFrame:
    """Sample documents according to ``recipe``, returning one row per sampled document and epoch.

    The columns are ``doc_id``, the recipe's levels as strings, ``epoch`` (zero-based),
    ``n_tokens``, ``token_offset`` (the start position in the leaf's stream) and ``n_taken``, which
    is less than ``n_tokens`` only when the budget truncates the document. ``token_count`` gives the
    number of tokens in a row and defaults to the word count of the full ``text``.

    A null level value forms its own branch. Documents with no tokens or a null id are never
    sampled, and rows are deduplicated by id. Ties in an epoch's order go to the smaller id. Other
    columns are ignored, and empty input returns no rows.
    """
    doc_sizes = materialize(_count_document_tokens(documents, recipe, token_count))
    leaves = leaf_budgets(doc_sizes, recipe).where("budget > 0")
    # To limit skew, split large leaves into sort key ranges, each a fraction of a shuffle partition.
    rows_per_range = doc_sizes.count() / (
        _RANGES_PER_PARTITION * get_shuffle_partitions(doc_sizes.sparkSession)
    )
    leaf_plans = leaves.select(
        "path",
        "available",
        "budget",
        F.expr("sequence(0, int((budget - 1) DIV greatest(available, 1))) AS epochs"),
        F.ceil(F.col("n_documents") / max(rows_per_range, 1)).alias("n_ranges"),
    )
    doc_epochs = (
        find_hot_keys(leaves, "path", "n_documents")
        .join(doc_sizes, leaf_plans)
        .withColumn("epoch", F.explode("epochs"))
        .withColumn("turn", F.xxhash64(F.lit(recipe.seed), "epoch", "doc_id"))
        .withColumn(
            "range", F.floor((F.col("turn") / 2.0**64 + 0.5) * F.col("n_ranges"))
        )
    )
    return (
        _with_token_offsets(doc_epochs)
        .where("token_offset < budget")
        .select(
            "doc_id",
            *(
                F.get("path", depth).alias(name)
                for depth, name in enumerate(recipe.levels)
            ),
            "epoch",
            "n_tokens",
            "token_offset",
            F.expr("least(n_tokens, budget - token_offset) AS n_taken"),
        )
    )


def leaf_budgets(doc_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute ``(path, n_documents, available, budget)`` per leaf from ``(path, n_tokens)``."""
    leaves = materialize(
        doc_sizes.groupBy("path").agg(
            F.count("*").alias("n_documents"), F.sum("n_tokens").alias("available")
        )
    )

    def aggregate_to_depth(depth: int) -> DataFrame:
        totals = leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            *(F.sum(name).alias(name) for name in ("n_documents", "available"))
        )
        return totals.withColumn("weight", _node_weight(recipe, depth))

    total_budget = (
        F.col("available")
        if recipe.total_tokens is None
        else F.lit(recipe.total_tokens)
    )
    budgets = aggregate_to_depth(0).withColumn("budget", total_budget.cast("bigint"))
    depths = range(1, len(recipe.levels) + 1)
    for depth in depths:
        leaves = leaves.where(_node_weight(recipe, depth) > 0)
    for depth in depths:
        children = aggregate_to_depth(depth).withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "capacity": F.col("available") * recipe.max_epochs,
            }
        )
        parents = budgets.selectExpr("path AS parent", "budget AS shared")
        budgets = _allocate_sibling_budgets(children.join(parents, "parent"))
    return materialize(budgets.select("path", "n_documents", "available", "budget"))


def _count_document_tokens(
    documents: DataFrame, recipe: Recipe, token_count: Column | None
) -> DataFrame:
    token_count = (
        F.regexp_count("text", F.lit(_WORD_PATTERN))
        if token_count is None
        else token_count
    )
    doc_sizes = documents.select(
        "doc_id",
        F.greatest(token_count.cast("bigint"), F.lit(0)).alias("n_tokens"),
        F.array(*(F.col(name).cast("string") for name in recipe.levels)).alias("path"),
    )
    return deduplicate_by_key(doc_sizes, "doc_id")


def _node_weight(recipe: Recipe, depth: int) -> Column:
    """Return the weight of the node at ``depth`` on a row's path."""
    weight = F.lit(1.0)
    paths = [path for path in recipe.weights if len(path) == depth]
    for path in sorted(paths, key=lambda path: -path.count("*")):
        matches = F.lit(True)
        for level, name in enumerate(path):
            if name != "*":
                matches &= F.get("path", level).eqNullSafe(name)
        weight = F.when(matches, float(recipe.weights[path])).otherwise(weight)
    return weight


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Add each node's ``budget`` by splitting the ``shared`` token budget of its ``parent``.

    Uses weighted water-filling: every sibling gets the same number of tokens per unit of weight, up
    to its capacity. Siblings saturate in order of capacity per weight, and the fill level is the
    maximum obtained by treating each prefix of that order as saturated. Tokens left over from
    rounding down are assigned by the largest remainder method.
    """
    sibling_window = Window.partitionBy("parent")
    capacity_asc_window = sibling_window.orderBy(F.expr("capacity / weight"), "path")
    preceding_capacity = F.sum("capacity").over(capacity_asc_window) - F.col("capacity")
    capacity_desc_window = sibling_window.orderBy(
        F.expr("capacity / weight").desc(), F.desc("path")
    )
    fill_level = (F.col("shared") - preceding_capacity) / F.sum("weight").over(
        capacity_desc_window
    )
    remainder_window = sibling_window.orderBy(
        F.expr("whole = capacity"), F.expr("whole - ideal"), "path"
    )
    n_unallocated = F.col("shared") - F.sum("whole").over(sibling_window)
    rounds_up = F.row_number().over(remainder_window) <= n_unallocated
    return (
        nodes.withColumn("level", fill_level)
        .withColumn(
            "ideal",
            F.least("capacity", F.col("weight") * F.max("level").over(sibling_window)),
        )
        .withColumn("whole", F.floor("ideal"))
        .withColumn(
            "budget", F.least("capacity", F.col("whole") + rounds_up.cast("int"))
        )
    )


def _with_token_offsets(doc_epochs: DataFrame) -> DataFrame:
    """Add ``token_offset``, the total tokens of all preceding epochs, ranges and rows in a leaf."""
    range_key = ["path", "epoch", "range"]
    range_totals = doc_epochs.groupBy(*range_key).agg(F.sum("n_tokens").alias("total"))
    range_end = F.sum("total").over(
        Window.partitionBy("path", "epoch").orderBy("range")
    )
    range_starts = range_totals.select(
        *range_key, (range_end - F.col("total")).alias("start")
    )
    running_total = F.sum("n_tokens").over(
        Window.partitionBy(*range_key).orderBy("turn", "doc_id")
    )
    joined = doc_epochs.where("n_tokens > 0").join(range_starts, range_key)
    offset = F.expr("epoch * available + start") + running_total - F.col("n_tokens")
    return joined.withColumn("token_offset", offset)
