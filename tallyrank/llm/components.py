"""Connected components of a graph with integer node ids."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.tasks import lookup
from tallyrank.sources.scratch import Workspace


def find_connected_components(
    links: DataFrame, workspace: Workspace, links_per_task: int = 500_000
) -> DataFrame:
    """Return ``(node, parent)``, mapping each non-root node to the smallest id in its component.

    ``links`` is a materialized edge list. In each round, every task contracts its partition of the
    links to stars. The small-star and large-star steps of Kiveris et al. (2014) then merge stars
    across partitions, converging in roughly O(log n) rounds for any graph topology.
    """
    endpoints = links.toDF("a", "b").where("a != b")
    links = endpoints.selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    while True:
        n_partitions = max(math.ceil(links.count() / links_per_task), 1)
        groups = links.groupBy(F.pmod(F.xxhash64("node", "parent"), n_partitions))
        links = workspace.store(
            groups.applyInArrow(_contract_to_stars, "node bigint, parent bigint"), links
        )
        if _are_disjoint_stars(links):
            return links
        links = workspace.store(_small_star(links), links)
        links = workspace.store(_large_star(links), links)


def _contract_to_stars(links: pa.Table) -> pa.Table:
    ids, endpoints = np.unique([links["node"], links["parent"]], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": ids, "parent": ids[roots]}).filter(ids != ids[roots])


def _are_disjoint_stars(links: DataFrame) -> bool:
    """Return whether every child node appears in exactly one link."""
    endpoints = links.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    in_chain = F.expr("bool_or(is_child) AND count(*) > 1 AS in_chain")
    return endpoints.groupBy("id").agg(in_chain).where("in_chain").count() == 0


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("smallest"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    joined = lookup(links, _get_min_parents(links), "node")
    return joined.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's parent with that parent's smallest parent, if it has one."""
    grandparents = _get_min_parents(links).withColumnRenamed("node", "parent")
    joined = lookup(links, grandparents, "parent", "left")
    return joined.selectExpr("node", "coalesce(smallest, parent) AS parent").distinct()
