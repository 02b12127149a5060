"""Per-block superstep kernels for graph algorithms. This module is serialized with the tasks.

Page ``number`` is in block ``number % n_blocks`` at *local index* ``number // n_blocks``. For each
destination block (``to``), a block has one `EDGES_SCHEMA` row and sends one `MESSAGES_SCHEMA` row.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tallyrank.functions.packing import pack, unpack

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_SCHEMA = "block int, to int, sources binary, gaps binary, shares binary"
# A row with "kept" set carries the block's own state into the next superstep.
MESSAGES_SCHEMA = "block int, kept boolean, arrays array<binary>"


def pack_edges(edges: pa.Table, n_blocks: int) -> pa.Table:
    """Sort a block's edges by destination and delta-encode its local indices as ``gaps``.

    If ``n_links`` is present, ``shares`` holds each edge's fraction of its source's total links.
    """
    sources = edges["src"].to_numpy() // n_blocks
    link_counts = (
        edges["n_links"].to_numpy() if "n_links" in edges.column_names else None
    )
    weights = (
        None
        if link_counts is None
        else link_counts / np.bincount(sources, link_counts)[sources]
    )
    rows = [
        (
            dst_block,
            pack(sources[indices]),
            pack(deltas),
            b"" if weights is None else pack(weights[indices]),
        )
        for dst_block, indices, deltas in _partition_by_block(
            edges["dst"].to_numpy(), n_blocks
        )
    ]
    dst_blocks, *arrays = zip(*rows, strict=True)
    columns = [
        edges["block"][: len(rows)],
        pa.array(dst_blocks, pa.int32()),
        *map(pa.array, arrays),
    ]
    return pa.table(columns, ["block", "to", "sources", "gaps", "shares"])


def lower_estimates(edges: pa.Table, news: pa.Table) -> pa.Table:
    """Apply decreases in neighbours' core number estimates and propagate any resulting decreases.

    Estimates are initialized to degrees. Each page keeps a histogram of its neighbours' estimates,
    with one bin per level up to its own estimate; the last bin also counts all higher levels.
    """
    block = edges["block"][0].as_py()
    inbox = news.to_pylist()
    edge_groups = edges.to_pylist()
    if len(inbox) == 1:
        return news.select(["block", "kept", "arrays"])
    if inbox:
        previous, histograms = next(
            map(unpack, row["arrays"]) for row in inbox if row["kept"]
        )
        updates = (map(unpack, row["arrays"]) for row in inbox if not row["kept"])
        current, histograms = _compute_h_indices(previous, histograms, updates)
    else:
        current = np.bincount(
            np.concatenate([unpack(group["sources"]) for group in edge_groups])
        )
        previous = np.full_like(current, np.iinfo(np.int64).max)
        histograms = np.zeros(current.sum(), int)
        histograms[current.cumsum()[current > 0] - 1] = current[current > 0]
    outbox = [(block, True, [current, histograms])]
    has_decreased = current < previous
    for group in edge_groups if has_decreased.any() else []:
        sources = unpack(group["sources"])
        if len(changed := np.flatnonzero(has_decreased[sources])):
            deltas = np.diff(unpack(group["gaps"]).cumsum()[changed], prepend=0)
            outbox.append(
                (
                    group["to"],
                    False,
                    [deltas, previous[sources[changed]], current[sources[changed]]],
                )
            )
    return _build_message_table(outbox)


def list_estimates(
    batches: Iterator[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(number, estimate)`` batches from the state rows produced by `lower_estimates`."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        estimates = unpack(row["arrays"][0])
        local_indices = np.flatnonzero(estimates)
        page_ids = local_indices * n_blocks + row["block"]
        yield pa.record_batch(
            {"number": page_ids, "estimate": estimates[local_indices]}
        )


def pack_ranks(
    batches: Iterator[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Encode ``(page, rank)`` rows as incoming rank contributions in `MESSAGES_SCHEMA` format."""
    for batch in batches:
        ranks, groups = batch["rank"].to_numpy(), _partition_by_block(
            batch["page"].to_numpy(), n_blocks
        )
        yield from _build_message_table(
            (dst, False, [deltas, ranks[idx]]) for dst, idx, deltas in groups
        ).to_batches()


def pass_ranks(
    edges: pa.Table, news: pa.Table, n_places: int, damping: float, added: float
) -> pa.Table:
    """Distribute ``damping * (added + incoming contributions)`` over each page's outgoing edges."""
    ranks = damping * (added + _sum_rank_messages(news, n_places))
    outbox = []
    for group in edges.to_pylist():
        deltas = unpack(group["gaps"])
        contributions = ranks[unpack(group["sources"])] * unpack(group["shares"])
        starts = np.append(0, np.flatnonzero(deltas[1:]) + 1)
        outbox.append(
            (
                group["to"],
                False,
                [deltas[starts], np.add.reduceat(contributions, starts)],
            )
        )
    return _build_message_table(outbox)


def unpack_ranks(news: pa.Table, n_places: int, n_blocks: int) -> pa.Table:
    """Return ``(page, rank)`` for the pages in one block with nonzero incoming contributions."""
    ranks = _sum_rank_messages(news, n_places)
    local_indices = np.flatnonzero(ranks)
    return pa.table(
        {
            "page": local_indices * n_blocks + news["block"][0].as_py(),
            "rank": ranks[local_indices],
        }
    )


def _sum_rank_messages(news: pa.Table, n_places: int) -> np.ndarray:
    ranks = np.zeros(n_places)
    for deltas, contributions in news["arrays"].to_pylist():
        ranks[unpack(deltas).cumsum()] += unpack(contributions)
    return ranks


def _compute_h_indices(
    estimates: np.ndarray,
    histograms: np.ndarray,
    updates: Iterable[Iterable[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each page's h-index and its histogram truncated to h bins.

    The h-index is the largest h such that at least h neighbours have an estimate of at least h.
    """
    last_bins = estimates.cumsum() - 1
    offsets = last_bins - estimates
    for deltas, previous, current in updates:
        pages = deltas.cumsum()
        np.subtract.at(
            histograms, offsets[pages] + np.minimum(previous, estimates[pages]), 1
        )
        np.add.at(histograms, offsets[pages] + np.minimum(current, estimates[pages]), 1)
    levels = np.arange(len(histograms)) - offsets.repeat(estimates)
    cumulative = histograms.cumsum()
    n_at_or_above = cumulative[last_bins].repeat(estimates) - cumulative + histograms
    is_supported = n_at_or_above >= levels
    bin_pages = np.arange(len(estimates)).repeat(estimates)
    h_indices = np.bincount(bin_pages[is_supported], minlength=len(estimates))
    return (
        h_indices,
        np.where(levels == h_indices.repeat(estimates), n_at_or_above, histograms)[
            is_supported
        ],
    )


def _partition_by_block(
    page_ids: np.ndarray, n_blocks: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (block, input indices, local index deltas) per non-empty block, in local index order."""
    local_indices, blocks = np.divmod(page_ids, n_blocks)
    order = np.lexsort((local_indices, blocks))
    for indices in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
        yield int(blocks[indices[0]]), indices, np.diff(
            local_indices[indices], prepend=0
        )


def _build_message_table(
    messages: Iterable[tuple[int, bool, list[np.ndarray]]],
) -> pa.Table:
    schema = pa.schema(
        {"block": pa.int32(), "kept": pa.bool_(), "arrays": pa.list_(pa.binary())}
    )
    packed = [
        {"block": block, "kept": is_state, "arrays": [pack(array) for array in arrays]}
        for block, is_state, arrays in messages
    ]
    return pa.Table.from_pylist(packed, schema)
