"""An exact n-gram Jaccard self-join on parity sketches.

The sketches of similar sets differ in few blocks, so by the pigeonhole principle they match in all
the others. No stage drops a true match or materializes all candidate pairs of a group:

1. *Filter.* Count block frequencies across the coarse sketches of all documents. A document with
   too many unique blocks cannot have a match. Identical sets are deduplicated.
2. *Join.* Build finer sketches for the remaining documents and join on blocks. A similar pair must
   share a block that is among the rarest of both, so boilerplate blocks are seldom used.
3. *Verify.* Compare candidates in tiles of bounded size, first by the Hamming distance of their
   sketches and then as sets. For connected components, a tile emits only a spanning forest.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.llm.components import find_connected_components
from tallyrank.llm.documents import select_texts_with_unique_ids
from tallyrank.llm.parity_sketches import JaccardThreshold
from tallyrank.llm.tasks import find_hot_keys, map_texts
from tallyrank.llm.tiles import Tiles
from tallyrank.llm.words import Ragged, Words, mix64, shingles
from tallyrank.sources.scratch import Workspace, materialize

_COARSE, _FINE = 1.1, 2.0

_FINGERPRINT_COLUMNS = ["n_shingles", "print_a", "print_b"]
_SKETCHES_SCHEMA = "sketches array<struct<needed: bigint, blocks: array<bigint>>>"


def similarity_components(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Group similar documents into connected components: ``(doc_id, n_shingles, component_id)``.

    ``component_id`` is the smallest id in the component, or the document's own id if unmatched.

    Text is split on ASCII spaces, with A to Z lower-cased. A document's set is the distinct
    shingles of its full text, stored as 64-bit hashes; a text shorter than ``shingle_words`` is one
    shingle. Two documents match if the Jaccard similarity of their sets is at least ``min_percent``
    (inclusive). Null texts and texts without words have an empty set and never match.

    Rows with a null id are dropped, and the rest are deduplicated by id. Other columns are ignored,
    and empty input returns no rows.
    """
    with Workspace() as workspace:
        join = _SimilarityJoin(documents, shingle_words, min_percent, workspace)
        parents = find_connected_components(join.tiles.spanning_links(), workspace)
        members = join.with_class(join.classes.join(parents, "node", "left"))
        component = F.coalesce("parent", "node", "doc_id").alias("component_id")
        return materialize(members.select("doc_id", "n_shingles", component))


def similar_pairs(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the edges behind `similarity_components` as ``(doc_id, other_id, jaccard)``.

    ``other_id`` is the smaller id. Documents with identical sets are represented by their smallest
    id, and the duplicates are paired only with that representative. All edges between
    representatives are listed, so for a large group of near-duplicates the result is far larger
    than the components.
    """
    with Workspace() as workspace:
        join = _SimilarityJoin(documents, shingle_words, min_percent, workspace)
        duplicates = join.with_class(join.classes).where("doc_id != node")
        return materialize(
            join.tiles.all_links().union(duplicates.selectExpr("doc_id", "node", "1d"))
        )


class _SimilarityJoin:
    """Builds ``classes`` of identical sets (one ``node`` each) and the candidate ``tiles``."""

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int,
        min_percent: int,
        workspace: Workspace,
    ):
        if shingle_words < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "shingles need a word, and min_percent must be from 1 to 100"
            )
        texts = select_texts_with_unique_ids(documents)
        threshold = JaccardThreshold(min_percent)
        self._sketched = workspace.store(_sketch_texts(texts, shingle_words, threshold))
        self.classes = workspace.store(
            self._sketched.where("n_shingles > 0")
            .groupBy(*_FINGERPRINT_COLUMNS)
            .agg(F.min("doc_id").alias("node"), F.count("*").alias("n"))
        )
        representatives = self.classes.selectExpr("node AS doc_id")
        candidate_ids = workspace.store(
            representatives.join(
                _filter_candidates(self._sketched), "doc_id", "left_semi"
            )
        )
        candidate_texts = texts.join(candidate_ids, "doc_id", "left_semi")
        sets = workspace.store(
            _build_sketched_sets(candidate_texts, shingle_words, threshold)
        )
        self.tiles = Tiles(
            sets, _assign_candidate_buckets(sets, workspace), threshold, workspace
        )

    def with_class(self, class_attrs: DataFrame) -> DataFrame:
        """Left-join every document to its ``class_attrs``, which are null for empty sets."""
        documents = self._sketched.drop("sketches")
        return find_hot_keys(self.classes, _FINGERPRINT_COLUMNS, "n").join(
            documents, class_attrs, "left"
        )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    return shingles(
        Words.between_spaces(pc.ascii_lower(texts)).hashes(), shingle_words
    ).distinct()


def _sketch_column(
    sets: Ragged, threshold: JaccardThreshold, resolution: float
) -> pa.ListArray:
    sketches = threshold.banded_sketches(sets, resolution)
    columns = [sketches.needed, sketches.blocks.to_arrow()]
    structs = pa.StructArray.from_arrays(columns, ["needed", "blocks"])
    return pa.ListArray.from_arrays(
        sketches.owners.searchsorted(np.arange(len(sets.bounds))), structs
    )


def _sketch_texts(
    texts: DataFrame, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Compute the size, 128-bit fingerprint and coarse sketches of each document's shingle set."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = _shingle_sets(batch["text"], shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.sizes,
            "print_a": sets.sums().view(np.int64),
            "print_b": Ragged(mix64(sets.values), sets.bounds).sums().view(np.int64),
            "sketches": _sketch_column(sets, threshold, _COARSE),
        }

    fingerprint_schema = ", ".join(f"{name} bigint" for name in _FINGERPRINT_COLUMNS)
    return map_texts(
        texts, sketch_batch, f"doc_id bigint, {fingerprint_schema}, {_SKETCHES_SCHEMA}"
    )


def _build_sketched_sets(
    texts: DataFrame, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Compute each document's full shingle set, its size and its fine sketches."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = _shingle_sets(batch["text"], shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.sizes,
            "shingles": sets.to_arrow(),
            "sketches": _sketch_column(sets, threshold, _FINE),
        }

    schema = (
        f"doc_id bigint, n_shingles bigint, shingles array<bigint>, {_SKETCHES_SCHEMA}"
    )
    return map_texts(texts, sketch_batch, schema)


def _sketches(sketched: DataFrame) -> DataFrame:
    """Explode sketches into ``(doc_id, n_shingles, band, needed, blocks, n_blocks)``.

    Band 0 is the document's own band.
    """
    exploded = sketched.select("*", F.posexplode("sketches").alias("band", "sketch"))
    n_blocks = F.size("sketch.blocks").alias("n_blocks")
    return exploded.select("doc_id", "n_shingles", "band", "sketch.*", n_blocks)


def _explode_blocks(sketched: DataFrame) -> DataFrame:
    return _sketches(sketched).withColumn("block", F.explode("blocks")).drop("blocks")


def _filter_candidates(sketched: DataFrame) -> DataFrame:
    """Return the ids of documents with a sketch that has at least ``needed`` non-unique blocks."""
    unique_block_counts = (
        _explode_blocks(sketched)
        .groupBy("block")
        .agg(
            *map(
                F.expr, ("count(*) AS n", "min(doc_id) AS doc_id", "min(band) AS band")
            )
        )
        .where("n = 1")
        .groupBy("doc_id", "band")
        .count()
    )
    sketch_stats = _sketches(sketched).join(
        unique_block_counts, ["doc_id", "band"], "left"
    )
    return sketch_stats.where("n_blocks - zeroifnull(count) >= needed").select("doc_id")


def _assign_candidate_buckets(sets: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign documents to buckets so that any two similar documents share a bucket.

    Returns ``(doc_id, n_shingles, place, typicality)``, where ``place`` is the bucket id. Blocks
    that occur in exactly the same documents form one bucket. A similar pair shares ``needed``
    blocks, so each document can skip its largest buckets as long as they cover fewer blocks than
    that (prefix filtering).
    """
    blocks = _explode_blocks(sets)
    shared_blocks = workspace.store(
        blocks.groupBy("block")
        .agg(F.expr("count(*) AS n"), F.expr("bit_xor(xxhash64(doc_id)) AS place"))
        .where("n > 1")
    )
    assignments = find_hot_keys(shared_blocks, "block", "n").join(blocks, shared_blocks)
    block_counts = assignments.groupBy(assignments.drop("block").columns).count()
    sketch_window = Window.partitionBy("doc_id", "band")
    cumulative_blocks = F.sum("count").over(sketch_window.orderBy(F.desc("n"), "place"))
    mean_block_freq = F.sum(F.expr("n * count")).over(sketch_window) / F.col("n_blocks")
    return workspace.store(
        block_counts.withColumns(
            {"passed": cumulative_blocks, "typicality": mean_block_freq}
        )
        .where("passed >= needed")
        .select("doc_id", "n_shingles", "place", "typicality")
    )
