"""Approximate nearest neighbours by inner product: inverted lists and an adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid. Lists are stored in shards of
bounded size, rotated and split into column blocks, so a skewed list simply spans more shards.
Queries are grouped into blocks and joined to the shards of the lists they probe. The nearest lists
are probed first to set a score threshold, which prunes most candidates in the other lists early.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.dimension_scan import Queries, Shard, split_column_blocks
from tallyrank.llm.documents import sample_by_hash, deduplicate_by_key
from tallyrank.llm.tasks import arrow_schema, to_list_column, to_matrix
from tallyrank.operators.ordering import top_per_group
from tallyrank.operators.skew import fan_out
from tallyrank.sources.scratch import materialize

_LOG = logging.getLogger(__name__)

_MIN_LIST_SIZE = 128
_MAX_LISTS = 4096
_SAMPLES_PER_LIST = 32
_KMEANS_ITERATIONS = 8
_VALUES_PER_SHARD = 1 << 18
_QUERIES_PER_BLOCK = 512

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double, list int"


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 10, recall: float = 0.96
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product: ``(query_id, rank, vec_id, score)``.

    Both inputs have ``(vec_id, embedding)``, and a query never matches its own id. Scores are
    exact, in double precision, and ties go to the smaller id. The number of lists probed is tuned
    to reach ``recall`` against brute force on a sample of the queries.

    Rows are dropped if their id is null, or their vector is null, zero or has a null or non-finite
    component. Rows are deduplicated by id, and shorter vectors are padded with zeros. Other columns
    are ignored, and empty input returns no rows.
    """
    index = VectorIndex.build(vectors)
    queries = materialize(filter_valid_vectors(queries))
    return index.search(queries, k, index.probes_for(queries, k, recall))


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr("bigint(vec_id)", "cast(embedding AS array<double>)")
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return deduplicate_by_key(
        typed.where(f"{is_finite} AND exists(embedding, x -> x != 0)"), "vec_id"
    )


@dataclass(frozen=True)
class VectorIndex:
    """A sharded inverted file index. List i has ``sizes[i]`` vectors in ``n_shards[i]`` shards."""

    centroids: np.ndarray
    rotation: np.ndarray
    sizes: np.ndarray
    n_shards: np.ndarray
    shards: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, max_sample: int = 100_000, seed: int = 0
    ) -> "VectorIndex":
        """Index all valid vectors. Only centroids are fitted, on at most ``max_sample`` vectors."""
        vectors = filter_valid_vectors(vectors)
        n_vectors, dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
        vectors = _resize_embeddings(vectors, dim := dim or 1)
        n_lists = max(
            min(math.isqrt(n_vectors), n_vectors // _MIN_LIST_SIZE, _MAX_LISTS), 1
        )
        sample_size = min(n_lists * _SAMPLES_PER_LIST, max_sample)
        sample = sample_by_hash(vectors, "vec_id", sample_size).toArrow()["embedding"]
        centroids = (
            _fit_centroids(to_matrix(sample), n_lists)
            if n_vectors
            else np.zeros((1, dim))
        )
        rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))

        @F.arrow_udf("int")
        def assign_list(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                _assign_to_centroids(to_matrix(embeddings), centroids), pa.int32()
            )

        assigned = vectors.withColumn("list", assign_list("embedding"))
        counts = dict(assigned.groupBy("list").count().collect())
        sizes = np.array([counts.get(list_id, 0) for list_id in range(len(centroids))])
        n_shards = np.ceil(
            sizes / max(min(_VALUES_PER_SHARD / dim, 2 * sizes.mean()), 1)
        )
        shard_id = F.pmod(
            F.xxhash64("vec_id"), F.lit(n_shards.astype(int))[F.col("list")]
        )
        shards = materialize(
            _pack_shards(assigned.withColumn("shard", shard_id), rotation)
        )
        return cls(centroids, rotation, sizes, n_shards.astype(int), shards)

    def search(
        self, queries: DataFrame, k: int, n_probes: int, z: float = 3.0
    ) -> DataFrame:
        """Rank the top ``k`` matches in ``n_probes`` lists, pruning at ``z`` standard deviations.

        ``queries`` must come from `filter_valid_vectors`. A query with fewer than ``k`` matches in
        its nearest lists falls back to probing all remaining lists.
        """
        n_nearest = math.ceil(n_probes / 16)
        prepared_queries = self._asking(queries)
        first_pass = materialize(
            self._probe(prepared_queries, f"slice(lists, 1, {n_nearest})", k, z)
        )
        min_scores = first_pass.where(f"place = {k}").selectExpr(
            "query_id", "score AS floor"
        )
        n_remaining_expr = f"if(floor IS NULL, size(lists), {n_probes - n_nearest})"
        with_min_scores = prepared_queries.drop("floor").join(
            min_scores, "query_id", "left"
        )
        second_pass = self._probe(
            with_min_scores, f"slice(lists, {n_nearest + 1}, {n_remaining_expr})", k, z
        )
        top_k = _best(first_pass.union(second_pass).drop("place"), k)
        return top_k.selectExpr("query_id", "place AS rank", "vec_id", "score")

    def probes_for(
        self, queries: DataFrame, k: int, recall: float, max_queries: int = 200
    ) -> int:
        """Estimate how many lists to probe to reach ``recall``, sampling up to ``max_queries``."""
        sample = materialize(
            self._asking(sample_by_hash(queries, "vec_id", max_queries))
        )
        if not len(query_table := sample.select("query_id", "embedding").toArrow()):
            return 1
        ground_truth = self._brute_force(query_table, k).join(
            F.broadcast(sample), "query_id"
        )
        depths = np.sort(
            ground_truth.selectExpr("array_position(lists, list)").toArrow()[0] or [1]
        )
        n_probes = int(depths[math.ceil(recall * len(depths)) - 1])
        sample_recall = (depths <= n_probes).mean()
        _LOG.info(
            "%d of %d lists give a recall of %.3f",
            n_probes,
            len(self.sizes),
            sample_recall,
        )
        return n_probes

    def _brute_force(self, query_table: pa.Table, k: int) -> DataFrame:
        """Return the exact top ``k`` for a small set of queries by scanning every shard."""
        ids = query_table["query_id"].to_numpy()
        vectors = to_matrix(query_table["embedding"])
        queries = Queries(ids, vectors, np.full(len(ids), -np.inf))
        return _search_shards(
            self.shards, lambda row: _unpack_shard(row).brute_force(queries, k), k
        )

    def _asking(self, queries: DataFrame) -> DataFrame:
        """Return ``(query_id, embedding, floor, lists)``, with non-empty lists ranked best first."""
        non_empty_lists = np.flatnonzero(self.sizes).astype(np.int32)
        centroids = self.centroids[non_empty_lists]

        @F.arrow_udf("array<int>")
        def rank_lists(embeddings: pa.Array) -> pa.Array:
            blocks = _split_into_blocks(to_matrix(embeddings))
            return to_list_column(
                np.vstack(
                    [non_empty_lists[np.argsort(-b @ centroids.T)] for b in blocks]
                )
            )

        return _resize_embeddings(queries, len(self.rotation)).select(
            F.col("vec_id").alias("query_id"),
            "embedding",
            F.lit(None).cast("double").alias("floor"),
            rank_lists("embedding").alias("lists"),
        )

    def _probe(
        self, queries: DataFrame, lists_expr: str, k: int, z: float
    ) -> DataFrame:
        """Return each query's top ``k`` matches in the lists selected by ``lists_expr``."""
        rotation = self.rotation
        n_blocks = queries.count() // _QUERIES_PER_BLOCK + 1
        last_shard = F.lit(self.n_shards - 1)[F.col("list")]
        probes = (
            queries.selectExpr(
                "query_id", "embedding", "floor", f"explode({lists_expr}) AS list"
            )
            .withColumn("shard", F.explode(F.sequence(F.lit(0), last_shard)))
            .withColumn("block", F.pmod(F.xxhash64("query_id"), n_blocks))
        )
        query_blocks = (
            fan_out(probes, "list", "shard")
            .groupBy("list", "shard", "block")
            .agg(
                F.collect_list(F.struct("query_id", "embedding", "floor")).alias(
                    "queries"
                )
            )
        )
        # Force a sort-merge join: Spark cannot estimate the fan-out and might broadcast the blocks.
        joined = query_blocks.hint("merge").join(self.shards, ["list", "shard"])
        return _search_shards(
            joined,
            lambda row: _unpack_shard(row).search(_unpack_queries(row), rotation, k, z),
            k,
        )


def _search_shards(
    shards: DataFrame, search_fn: Callable[[pa.StructScalar], dict], k: int
) -> DataFrame:
    """Apply ``search_fn`` to each shard row and return the overall top ``k`` matches per query."""
    output_schema = arrow_schema(_MATCHES_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                matches = search_fn(row)
                matches["list"] = pa.repeat(row["list"], len(matches["score"]))
                yield pa.record_batch(matches, output_schema)

    return _best(shards.mapInArrow(search_partition, _MATCHES_SCHEMA), k)


def _best(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)


def _resize_embeddings(vectors: DataFrame, dim: int) -> DataFrame:
    padded = F.concat(
        "embedding", F.array_repeat(F.lit(0.0), dim - F.size("embedding"))
    )
    return vectors.withColumn("embedding", F.slice(padded, 1, dim))


def _fit_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    centroids = np.unique(sample[:n_lists], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _assign_to_centroids(sample, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, sample)
        counts = np.bincount(assignments, minlength=len(centroids))
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _assign_to_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    relative_dists = (
        half_sq_norms - block @ centroids.T for block in _split_into_blocks(vectors)
    )
    return np.hstack([block.argmin(axis=1) for block in relative_dists])


def _split_into_blocks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, len(vectors) // _QUERIES_PER_BLOCK + 1)


def _pack_shards(vectors: DataFrame, rotation: np.ndarray) -> DataFrame:
    """Pack each shard into one row, with its vectors and blocks serialized as raw doubles."""
    schema = "list int, shard bigint, ids array<bigint>, vectors binary, blocks array<binary>"
    output_schema = arrow_schema(schema)

    def pack_shard(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        embeddings = to_matrix(group["embedding"])
        blocks = [
            block.tobytes() for block in split_column_blocks(embeddings @ rotation)
        ]
        values = [*key, group["vec_id"].to_numpy(), embeddings.tobytes(), blocks]
        return pa.table([[value] for value in values], schema=output_schema)

    return vectors.groupBy("list", "shard").applyInArrow(pack_shard, schema)


def _unpack_shard(row: pa.StructScalar) -> Shard:
    ids = row["ids"].values.to_numpy()
    buffers = row["vectors"], *row["blocks"]
    vectors, *blocks = (
        np.frombuffer(buf.as_py()).reshape(len(ids), -1) for buf in buffers
    )
    return Shard(ids, vectors, blocks)


def _unpack_queries(row: pa.StructScalar) -> Queries:
    ids, embeddings, min_scores = row["queries"].values.flatten()
    return Queries(
        ids.to_numpy(), to_matrix(embeddings), min_scores.fill_null(-np.inf).to_numpy()
    )
