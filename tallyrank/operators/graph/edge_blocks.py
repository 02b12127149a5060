"""Pack encoded edges into blocks partitioned by source, so each iteration is one cheap stage."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions import edge_arrays
from tallyrank.operators.blocks import Blocks
from tallyrank.sources.scratch import Workspace

# These limits affect only the execution plan, not the result.
MIN_EDGES_PER_BLOCK = 50_000
MAX_EDGES_PER_BLOCK = 3_000_000


def build_edge_blocks(edges: DataFrame, workspace: Workspace) -> tuple[Blocks, int]:
    """Pack edges into `edge_arrays` blocks and return the blocks and their count.

    Expects materialized ``(src, dst)`` rows with an optional ``n_links`` column.
    """
    n_edges = edges.count()
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(n_cores, math.ceil(n_edges / MIN_EDGES_PER_BLOCK))
    n_blocks = max(1, target_parallelism, math.ceil(n_edges / MAX_EDGES_PER_BLOCK))
    packed = (
        edges.withColumn("block", F.expr(f"int(src % {n_blocks})"))
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda rows: edge_arrays.pack_edges(rows, n_blocks),
            edge_arrays.EDGES_SCHEMA,
        )
    )
    return Blocks(packed, n_blocks, workspace), n_blocks
