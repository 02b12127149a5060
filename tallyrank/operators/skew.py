"""Joins that keep partitions balanced when the join key is skewed.

Words and links follow power laws: a single word or hub page can account for a third of a table.
Adaptive query execution (AQE) splits a skewed key only when both sides of a join come directly from
a shuffle, which is not the case when one side is a freshly aggregated total or rank. These joins
therefore salt the hot keys explicitly.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Keys with at most the configured number of rows are never split.
ROWS_PER_SLICE_SETTING = "spark.tallyrank.rowsPerSlice"
_DEFAULT_ROWS_PER_SLICE = 200_000

# Hot keys are split into slices (salt buckets); about this many fill an average shuffle partition.
_SLICES_PER_PARTITION = 4

# Key frequencies are estimated from a sample of about this many rows per slice. This affects only
# the query plan, not the result.
_SAMPLES_PER_SLICE = 200

# Maximum number of narrow rows to broadcast, regardless of the size of their table.
BROADCAST_ROWS = 250_000


def lookup(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, salting hot keys across tasks.

    Detecting hot keys rescans ``rows``, so it should be materialized or cheap to compute.
    """
    return HotKeys(rows, key).join(rows, table, how)


def join_skewed_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    count_col: str,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join to a materialized ``table`` whose positive ``count_col`` holds each key's frequency.

    A bounded number of the most frequent keys is broadcast, and only ``rows`` with other keys are
    shuffled. For words, those are a small fraction with no hot keys. ``rows`` is scanned twice
    unless the whole table is broadcast.
    """
    how = "left" if keep_unmatched else "inner"
    freq_bin = F.floor(4 * F.log2(count_col))
    n_cumulative = 0
    for cutoff, n_rows in sorted(
        table.groupBy(freq_bin).count().collect(), reverse=True
    ):
        if (n_cumulative := n_cumulative + n_rows) > BROADCAST_ROWS:
            hot = F.broadcast(table.where(freq_bin > cutoff))
            cold = _exclude_hot_keys(rows, hot, key, count_col).join(
                table.where(freq_bin <= cutoff), key, how
            )
            return rows.join(hot, key).unionByName(cold)
    return rows.join(F.broadcast(table), key, how)


def _exclude_hot_keys(
    rows: DataFrame, hot_table: DataFrame, key: str, count_col: str
) -> DataFrame:
    if set(hot_table.columns) == {key, count_col}:
        # Reuse the inner join's broadcast. An anti join would build a separate, key-only broadcast.
        return (
            rows.join(hot_table, key, "left").where(F.isnull(count_col)).drop(count_col)
        )
    return rows.join(hot_table, key, "left_anti")


def fan_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions ahead of an operation that multiplies rows.

    AQE sizes tasks by their input and would otherwise coalesce a small input into a single task.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """Detects keys with too many rows for one task, once, for reuse across salted joins.

    The threshold is relative to the shuffle partition size, so there are only a few hot keys per
    partition regardless of table size. Their hashes are inlined in the query plan.

    If per-key row counts already exist, pass that table and name its ``count_col``. ``min_rows``
    overrides the session's minimum slice size, for rows that are expensive to process.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str | Sequence[str],
        count_col: str | None = None,
        min_rows: int | None = None,
    ):
        self._key = [key] if isinstance(key, str) else list(key)
        setting = rows.sparkSession.conf.get(
            ROWS_PER_SLICE_SETTING, str(_DEFAULT_ROWS_PER_SLICE)
        )
        self._n_slices = self._measure(rows, count_col, min_rows or int(setting))

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        how: str = "inner",
        spread: bool = False,
    ) -> DataFrame:
        """Join the profiled rows, or rows derived from them, to ``table``, salting hot keys.

        Duplicate rows get the same salt, so aggregate them first. ``spread`` applies `fan_out`.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would repeat the table's rows for every slice"
            )
        salted, key = self.salted(rows), self.join_key
        joined = (fan_out(salted, *key) if spread else salted).join(
            self.copied(table), key, how
        )
        return joined if self._n_slices is None else joined.drop("_salt")

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition by key, so grouping needs no further shuffle unless a key is hot."""
        return fan_out(self.salted(rows), *self.join_key).drop("_salt")

    @property
    def join_key(self) -> list[str]:
        """The columns used to join `salted` rows to a `copied` table."""
        return self._key if self._n_slices is None else [*self._key, "_salt"]

    @property
    def is_hot(self) -> Column | None:
        """Whether a row's key is hot, or None if there are no hot keys."""
        return None if self._n_slices is None else self._n_slices > 1

    def salted(self, rows: DataFrame) -> DataFrame:
        """Salt rows by their hash, so partitioning is deterministic across task retries."""
        if self._n_slices is None:
            return rows
        return rows.withColumn(
            "_salt", F.pmod(F.xxhash64(*rows.columns), self._n_slices)
        )

    def copied(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if self._n_slices is None:
            return table
        return table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._n_slices - 1))
        )

    def _measure(
        self, rows: DataFrame, count_col: str | None, min_rows: int
    ) -> Column | None:
        """Return an expression for each key's slice count, or None if no key needs splitting."""
        n_rows = (
            rows.agg(F.zeroifnull(F.sum(count_col))).first()[0]
            if count_col
            else rows.count()
        )
        if n_rows <= min_rows:
            return None
        max_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        slice_rows = max(min_rows, n_rows / max_slices)
        # Cast integer keys to bigint: the join sides may differ in width, which changes the hash.
        integer_cols = {
            name for name, dtype in rows.dtypes if dtype in ("int", "bigint")
        }
        key_exprs = [
            f"bigint({name})" if name in integer_cols else name for name in self._key
        ]
        key_hash = f"xxhash64({', '.join(key_exprs)})"
        if count_col:
            sizes = rows.select(F.expr(key_hash), F.col(count_col).alias("size"))
        else:
            fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows)
            sampled = rows.select(*self._key).sample(fraction, seed=0)
            sizes = sampled.groupBy(F.expr(key_hash)).agg(
                (F.count("*") / fraction).alias("size")
            )
        hot_keys = (
            sizes.where(F.col("size") > slice_rows)
            .orderBy(F.desc("size"))
            .take(max_slices)
        )

        hashes_by_slices = defaultdict(list)
        for hash_value, size in hot_keys:
            hashes_by_slices[2 ** math.ceil(math.log2(size / slice_rows))].append(
                f"{hash_value}L"
            )
        cases = [
            f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n_slices}L"
            for n_slices, hashes in hashes_by_slices.items()
        ]
        return F.expr(f"CASE {' '.join(cases)} ELSE 1L END") if cases else None
