"""Candidate verification for a similarity join, in tiles of bounded size.

Each document is assigned a *centre*: the document with the highest typicality in any of its
candidate buckets. Documents with the same centre are split into slices, and a tile consists of
one or two slices.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.parity_sketches import SetComparison, JaccardThreshold
from tallyrank.llm.tasks import find_hot_keys
from tallyrank.llm.words import Ragged
from tallyrank.operators.skew import fan_out, get_shuffle_partitions
from tallyrank.sources.scratch import Workspace

# Weights are in shingles: the maximum per slice and the minimum per document.
MAX_SLICE_WEIGHT = 1 << 20
_MIN_WEIGHT = 1 << 9
_MIN_SLICE_WEIGHT = 64 * _MIN_WEIGHT


class Tiles:
    """Compares the shingle ``sets`` ``(doc_id, shingles)`` of documents that share a bucket.

    ``buckets`` is the materialized table ``(doc_id, n_shingles, place, typicality)``, where
    ``place`` is the bucket key.
    """

    def __init__(
        self,
        sets: DataFrame,
        buckets: DataFrame,
        threshold: JaccardThreshold,
        workspace: Workspace,
    ):
        self._sets = sets.select("doc_id", "shingles")
        self._visits = buckets
        self._similarity = threshold
        self._store = workspace.store
        self._crowds = find_hot_keys(buckets, "place")

        best = F.expr("max(struct(typicality, doc_id)) AS best")
        shared_buckets = (
            buckets.groupBy("place").agg(best, F.count("*").alias("n")).where("n > 1")
        )
        weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight")
        candidates = self._crowds.join(buckets, shared_buckets).groupBy(
            "doc_id", weight
        )
        members = self._store(candidates.agg(F.expr("max(best).doc_id AS centre")))
        self._followers = members.withColumn("settled", F.lit(False))
        self._centres = find_hot_keys(self._followers, "centre")

        total_weight = self._followers.agg(F.zeroifnull(F.sum("weight"))).first()[0]
        weight_per_partition = total_weight / get_shuffle_partitions(sets.sparkSession)
        self._slice_weight = min(
            max(weight_per_partition, _MIN_SLICE_WEIGHT), MAX_SLICE_WEIGHT
        )

    def spanning_links(self) -> DataFrame:
        """Return sparse ``(doc_id, other_id)`` edges with the connected components of `all_links`.

        Each slice is first compared internally and against its centre. This resolves small groups
        and handles a large group of near-duplicates in linear time. Only the remaining candidates
        are compared across slices.
        """
        tile = "xxhash64(centre, slice) AS tile"
        sliced = self._sliced(self._followers)
        assignments = sliced.selectExpr(
            tile, "centre", "explode(array(doc_id, centre)) AS doc_id"
        )
        intra_links = self._compare(
            assignments.selectExpr("tile", "doc_id", "doc_id = centre leads"),
            _spanning_forest_links,
        )

        compared = sliced.selectExpr("*", tile).join(
            intra_links, ["tile", "doc_id"], "left"
        )
        is_resolved = "n_slices = 1 OR coalesce(other_id, doc_id) = centre AS settled"
        members = self._store(
            compared.selectExpr("doc_id", "weight", "centre", is_resolved)
        )
        cross_links = self._compare(self._paired_seats(members), _spanning_forest_links)
        return intra_links.union(cross_links).select("doc_id", "other_id")

    def all_links(self) -> DataFrame:
        """Return ``(doc_id, other_id, jaccard)`` per similar pair, with ``other_id < doc_id``."""
        links = self._compare(self._paired_seats(self._followers), _all_links)
        return links.drop("tile").distinct()

    def _sliced(self, members: DataFrame) -> DataFrame:
        """Add each member's ``slice`` index and the ``n_slices`` that its group needs.

        A group consists of the members with the same ``centre`` and ``settled`` flag. Settled
        members of a group need no further comparison with each other.
        """
        n_slices = F.ceil(F.sum("weight") / self._slice_weight).alias("n_slices")
        groups = members.groupBy("centre", F.col("settled").alias("kind")).agg(n_slices)
        with_slice_counts = self._centres.join(members, groups).where("kind = settled")
        return with_slice_counts.withColumn(
            "slice", F.pmod(F.xxhash64("doc_id"), "n_slices")
        )

    def _paired_seats(self, members: DataFrame) -> DataFrame:
        """Assign each member to one tile per slice of each group that it shares a bucket with."""
        slices = self._sliced(members).selectExpr(
            "doc_id", "struct(centre, settled) AS family", "slice", "n_slices"
        )
        bucketed = self._visits.select("doc_id", "place").join(slices, "doc_id")
        groups = bucketed.selectExpr(
            "place", "family AS other", "n_slices AS n_others"
        ).distinct()
        keys = "xxhash64(family, slice), xxhash64(other, other_slice)"
        pairs = self._crowds.join(bucketed, groups).where(
            "family != other OR NOT family.settled"
        )
        return (
            fan_out(pairs.drop("place"), "doc_id")
            .distinct()
            .selectExpr("*", "explode(sequence(0L, n_others - 1)) AS other_slice")
            .selectExpr(f"xxhash64(least({keys}), greatest({keys})) AS tile", "doc_id")
            .withColumn("leads", F.lit(False))
        )

    def _compare(
        self, assignments: DataFrame, find_links: Callable[[SetComparison], tuple]
    ) -> DataFrame:
        """Run ``find_links`` on each tile and return ``(tile, doc_id, other_id, jaccard)``."""
        threshold = self._similarity

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("leads", "descending"), ("doc_id", "ascending")])
            left, right, jaccard = find_links(
                SetComparison(Ragged.from_arrow(tile["shingles"]), threshold)
            )
            links = tile.select(["tile", "doc_id"]).take(left)
            links = links.append_column("other_id", tile["doc_id"].take(right))
            return links.append_column("jaccard", [jaccard])

        with_shingles = assignments.distinct().join(self._sets, "doc_id")
        tiles = fan_out(with_shingles, "tile").groupBy("tile")
        schema = "tile bigint, doc_id bigint, other_id bigint, jaccard double"
        return self._store(tiles.applyInArrow(compare_tile, schema))


def _spanning_forest_links(comparison: SetComparison) -> tuple:
    roots = comparison.leaders()
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return non_roots, roots[non_roots], pa.nulls(len(non_roots), pa.float64())


def _all_links(comparison: SetComparison) -> tuple:
    matches = [
        comparison.similar(i, np.arange(i)) for i in range(len(comparison.sizes))
    ]
    right, jaccards = zip(*matches, strict=True)
    left = np.repeat(np.arange(len(matches)), [len(indices) for indices in right])
    return left, np.concatenate(right), np.concatenate(jaccards)
