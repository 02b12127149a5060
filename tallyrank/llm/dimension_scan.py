"""Adaptive dimension scan over a single vector shard (based on Gao and Long, 2023).

After a random rotation, the fraction of any squared distance that falls in the first d of D
dimensions follows Beta(d/2, (D-d)/2). A candidate beats a query's current k-th inner product if and
only if their squared distance is within a certain radius. A candidate is pruned early once its
partial distance exceeds a statistically plausible fraction of that radius.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Column block boundaries as fractions of the dimensions. The first block is always scanned.
_BLOCK_ENDS = (1 / 2, 5 / 8, 3 / 4, 7 / 8, 1)
_ROUNDING_TOLERANCE = 1e-9
_VALUES_PER_BATCH = 1 << 22

# Parallel arrays of query row indices and candidate row indices.
Pairs = tuple[np.ndarray, np.ndarray]


def split_column_blocks(rotated: np.ndarray) -> list[np.ndarray]:
    ends = np.unique(np.ceil(np.multiply(_BLOCK_ENDS, rotated.shape[1])).astype(int))
    return [
        np.ascontiguousarray(block) for block in np.split(rotated, ends[:-1], axis=1)
    ]


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute inner products, summing left to right so that equal vectors always tie exactly."""
    return np.cumsum(a * b, axis=-1)[..., -1]


@dataclass(frozen=True)
class Queries:
    """Query vectors and score thresholds (``floors``) that k known neighbours already reach."""

    ids: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray

    def __getitem__(self, rows: slice) -> "Queries":
        return Queries(self.ids[rows], self.vectors[rows], self.floors[rows])


@dataclass(frozen=True)
class Shard:
    """A size-bounded part of an inverted list: ``vectors`` and their rotated column ``blocks``."""

    ids: np.ndarray
    vectors: np.ndarray
    blocks: list[np.ndarray]

    def search(self, queries: Queries, rotation: np.ndarray, k: int, z: float) -> dict:
        """Return each query's top k matches that reach its score threshold.

        Candidates are pruned at ``z`` standard deviations.
        """
        return self._in_parts(
            queries, lambda batch: self.survivors(batch, rotation, k, z), k
        )

    def brute_force(self, queries: Queries, k: int) -> dict:
        """Run an exact version of `search` by computing every inner product."""

        def select_top_candidates(batch: Queries) -> Pairs:
            scores = batch.vectors @ self.vectors.T
            top_n = min(k + 1, len(self.ids))
            cutoffs = np.partition(scores, -top_n, axis=1)[:, [-top_n]]
            return np.nonzero(scores >= cutoffs - _ROUNDING_TOLERANCE * np.abs(cutoffs))

        return self._in_parts(queries, select_top_candidates, k)

    def survivors(
        self, queries: Queries, rotation: np.ndarray, k: int, z: float
    ) -> Pairs:
        """Return the (query, candidate) index pairs that pass the pruning test for every block."""
        # Scaling a query preserves its ranking, and pruning works best at the candidates' norm.
        sq_norms = _squared_norms(self.vectors)
        scales = np.sqrt(sq_norms.mean() / _squared_norms(queries.vectors))
        blocks = split_column_blocks(scales[:, None] * queries.vectors @ rotation)
        sq_dists = _squared_norms(blocks[0])[:, None] + _squared_norms(self.blocks[0])
        sq_dists -= 2 * blocks[0] @ self.blocks[0].T

        min_scores = np.maximum(
            queries.floors, self._own_floors(queries, sq_norms / 2 - sq_dists, k)
        )
        radii = (1 + _ROUNDING_TOLERANCE) * (sq_norms.mean() + sq_norms) - 2 * (
            scales * min_scores
        )[:, None]
        bounds = _beta_upper_bounds(np.cumsum([block.shape[1] for block in blocks]), z)
        query_idx, cand_idx = np.nonzero(~(sq_dists > bounds[0] * radii))
        sq_dists = sq_dists[query_idx, cand_idx]
        radii = radii[query_idx, cand_idx]
        for query_block, shard_block, bound in zip(
            blocks[1:], self.blocks[1:], bounds[1:], strict=True
        ):
            sq_dists += _squared_norms(
                query_block.take(query_idx, axis=0) - shard_block.take(cand_idx, axis=0)
            )
            active = np.flatnonzero(~(sq_dists > bound * radii))
            query_idx = query_idx[active]
            cand_idx = cand_idx[active]
            sq_dists, radii = sq_dists[active], radii[active]
        return query_idx, cand_idx

    def _in_parts(
        self, queries: Queries, candidate_fn: Callable[[Queries], Pairs], k: int
    ) -> dict:
        batch_size = max(_VALUES_PER_BATCH // self.vectors.size, 1)
        batches = (
            queries[i : i + batch_size] for i in range(0, len(queries.ids), batch_size)
        )
        matches = [self._best(batch, *candidate_fn(batch), k) for batch in batches]
        columns = map(np.concatenate, zip(*matches, strict=True))
        return dict(zip(("query_id", "vec_id", "score"), columns, strict=True))

    def _own_floors(
        self, queries: Queries, estimates: np.ndarray, k: int
    ) -> np.ndarray | float:
        """Return the lowest exact score among the top k + 1 candidates by estimated score.

        The extra candidate is needed because one of them may be the query itself.
        """
        if len(self.ids) <= k:
            return -np.inf
        top_idx = np.argpartition(-estimates, k, axis=1)[:, : k + 1]
        return inner_products(queries.vectors[:, None], self.vectors[top_idx]).min(
            axis=1
        )

    def _best(
        self, queries: Queries, query_idx: np.ndarray, cand_idx: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = self.ids[cand_idx]
        scores = inner_products(queries.vectors[query_idx], self.vectors[cand_idx])
        order = np.lexsort((ids, -scores, query_idx))
        order = order[
            ((ids != queries.ids[query_idx]) & (scores >= queries.floors[query_idx]))[
                order
            ]
        ]
        top_k = order[
            np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order]) < k
        ]
        return queries.ids[query_idx[top_k]], ids[top_k], scores[top_k]


def _beta_upper_bounds(dims_scanned: np.ndarray, z: float) -> np.ndarray:
    """Return the Beta distribution's mean plus ``z`` standard deviations after each block."""
    means = dims_scanned / dims_scanned[-1]
    return np.minimum(
        means + z * np.sqrt(2 * means * (1 - means) / (dims_scanned[-1] + 2)), 1
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
