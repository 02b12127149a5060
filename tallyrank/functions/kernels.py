"""The few steps that run as Python inside tasks, each on a bounded amount of Arrow data.

This module imports nothing from the package and is sent along with the tasks, so executors need
only NumPy and PyArrow.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FREQUENT_ITEMS_SCHEMA = "item string, cnt bigint"

# More than rounding to nine decimals can add to a score.
SCORE_TOLERANCE = 1e-8

# Page numbers fit in so many bits, which leaves the others for a place within one block.
_NUMBER_BITS = 40


def frequent_items(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """A Misra-Gries summary of a string column, followed by a null item with the number of rows.

    Each count is too low by at most that number divided by ``capacity + 1``.
    """
    items = pa.array([], pa.string())
    counts = np.zeros(0, np.int64)
    n_rows = 0
    for batch in batches:
        n_rows += batch.num_rows
        encoded = pc.dictionary_encode(
            pa.concat_arrays([items, batch.column(0).cast(pa.string())])
        )
        merged = np.bincount(
            encoded.indices[len(items) :], minlength=len(encoded.dictionary)
        )
        merged[: len(items)] += counts
        if len(merged) > capacity:
            merged -= np.partition(merged, -capacity - 1)[-capacity - 1]
        items = encoded.dictionary.filter(merged > 0)
        counts = merged[merged > 0]
    yield pa.record_batch({"item": items, "cnt": counts})
    yield pa.record_batch({"item": pa.nulls(1, pa.string()), "cnt": [n_rows]})


def without_nearby_copies(
    batches: Iterator[pa.RecordBatch], key: list[str]
) -> Iterator[pa.RecordBatch]:
    """The first row of each ``key`` in each batch."""
    for batch in batches:
        numbered = (
            pa.table(batch).select(key).append_column("row", [np.arange(len(batch))])
        )
        firsts = numbered.group_by(key, use_threads=False).aggregate([("row", "min")])
        yield batch.take(firsts["row_min"].to_numpy())


def top_k_in_lists(
    lists: pa.Table, facts: pa.Table, size: int, damping: float
) -> pa.Table:
    """``(page, other, score)``: the best of the ``others`` in each page's lists.

    Each scores its boost times the weights of the lists that name it and of the hubs that it
    shares with the page. A row of ``facts`` gives a page's ``hubs``, or an ``other`` to pass over.
    """
    pages = np.union1d(lists["page"], facts["page"]).astype(np.int64)

    def keys(rows: pa.Table, column: str | None = None) -> np.ndarray:
        places = pages.searchsorted(rows["page"].to_numpy()) << _NUMBER_BITS
        return places.repeat(_list_lengths(rows[column])) if column else places

    askers = keys(lists, "others")
    n_hubs = _flatten_lists(lists["n_hubs"])
    pairs, firsts, pair_of = np.unique(
        askers + _flatten_lists(lists["others"]), return_index=True, return_inverse=True
    )
    weights = lists["degree"].to_numpy() ** -float(damping)
    closeness = np.bincount(pair_of, weights.repeat(_list_lengths(lists["others"])))

    if len(hubs := pc.list_flatten(facts["hubs"])):
        own = keys(facts, "hubs") + pc.struct_field(hubs, "id").to_numpy()
        own, rows = np.unique(own, return_index=True)
        weights = pc.struct_field(hubs, "degree").to_numpy()[rows] ** -float(damping)
        theirs = askers.repeat(n_hubs) + _flatten_lists(lists["hubs"])
        at = own.searchsorted(theirs).clip(max=len(own) - 1)
        entries = np.arange(len(askers)).repeat(n_hubs)
        is_shared = own[at] == theirs
        in_hubs = np.bincount(entries[is_shared], weights[at[is_shared]], len(askers))
        closeness = closeness + in_hubs[firsts]

    scores = np.round(closeness * _flatten_lists(lists["boosts"])[firsts], 9)
    places, others = np.divmod(pairs, 1 << _NUMBER_BITS)
    excluded = facts.filter(facts["other"].is_valid())
    is_excluded = np.isin(pairs, keys(excluded) + excluded["other"].to_numpy())
    usable = np.flatnonzero(~is_excluded & (pages[places] != others))
    ordered = usable[np.lexsort((-scores[usable], places[usable]))]
    best = ordered[
        np.arange(len(ordered)) - places[ordered].searchsorted(places[ordered]) < size
    ]
    return pa.table(
        {"page": pages[places[best]], "other": others[best], "score": scores[best]}
    )


def top_k_in_tile(tile: pa.Table, damping: float) -> pa.Table:
    """``(via, class, wanted, other, score)``: the best pages for each class, which has no page.

    A page scores its ``boost`` times the weights of the ``hubs`` that it shares with the class.
    It is skipped if even all of those could not lift it to the class's ``bar`` or among the best.
    """
    classes = tile.filter(tile["page"].is_null())
    pages = tile.filter(tile["page"].is_valid()).sort_by("boost")
    page_hubs = (
        pc.struct_field(pc.list_flatten(pages["hubs"]), "id")
        .to_numpy()
        .astype(np.int64)
    )
    by_hub = np.argsort(page_hubs)
    page_hubs = page_hubs[by_hub]
    members = pc.list_parent_indices(pages["hubs"]).to_numpy()[by_hub]

    boosts = pages["boost"].to_numpy()
    numbers = pages["page"].to_numpy().astype(np.int64)
    others = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    for asker in classes.select(["hubs", "wanted", "bar"]).to_pylist():
        weights = {hub["id"]: hub["degree"] ** -damping for hub in asker["hubs"]}
        # Every page shares the last hub, which is the tile's own.
        assured = (
            weights[asker["hubs"][-1]["id"]] * boosts[-min(asker["wanted"], len(pages))]
        )
        least = max(asker["bar"], assured) - SCORE_TOLERANCE
        start = boosts.searchsorted(least / sum(weights.values()))
        closeness = np.zeros(len(pages))
        for hub, weight in weights.items():
            first, end = page_hubs.searchsorted([hub, hub + 1])
            closeness[members[first:end]] += weight
        score = np.round(closeness[start:] * boosts[start:], 9)
        good = np.flatnonzero(score >= least)
        best = good[
            np.lexsort((numbers[start + good], -score[good]))[: asker["wanted"]]
        ]
        others.append(numbers[start + best])
        scores.append(score[best])
    rows = np.arange(len(classes)).repeat([len(best) for best in others[1:]])
    key = {
        name: classes[name].take(rows).cast(pa.int64())
        for name in ("via", "class", "wanted")
    }
    return pa.table(
        {**key, "other": np.concatenate(others), "score": np.concatenate(scores)}
    )


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
