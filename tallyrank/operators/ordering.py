"""Top-N queries and running totals that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.sources.scratch import Workspace, materialize

Order = Sequence[Column | str]


def order_by_score(score_col: str, name_col: str) -> Order:
    """Return sort keys for descending score, then ascending name.

    Scores are rounded to six decimals so floating-point summation order cannot affect the ranking.
    """
    return [F.round(score_col, 6).desc(), name_col]


def take_top_n(rows: DataFrame, order: Order, size: int) -> DataFrame:
    """Return the top ``size`` rows, prepending a 1-based ``place`` computed after the limit."""
    place = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(size).select(place.alias("place"), "*")


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Order, size: int
) -> DataFrame:
    """Return the top ``size`` rows of each group with their 1-based ``place``.

    Spark applies small limits in each task before the shuffle (a partial WindowGroupLimit), which
    prunes skewed groups early. When ``size`` is too large for that optimization, groups are salted.
    """
    conf = rows.sparkSession.conf
    if size >= int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(
            F.xxhash64(*rows.columns), int(conf.get("spark.sql.shuffle.partitions"))
        )
        rows = _take_top_n_per_group(rows, [*group, salt], order, size).drop("place")
    return _take_top_n_per_group(rows, group, order, size)


def first_per_group(rows: DataFrame, group: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, group, order, 1).drop("place")


def with_running_totals(
    rows: DataFrame, order: Order, workspace: Workspace | None = None, **amounts: Column
) -> DataFrame:
    """Add an inclusive cumulative sum column for each amount. ``order`` must be a total order.

    Each task sums one range partition, then adds the totals of the preceding partitions. Those
    totals take one row per shuffle partition, regardless of table size. The partitions are
    materialized first, in ``workspace`` if given, because Spark picks range boundaries by random
    sampling.
    """
    partitioned = (workspace.store if workspace else materialize)(
        rows.repartitionByRange(*order).withColumns(
            {**amounts, "_range": F.spark_partition_id()}
        )
    )
    prior_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    prefix_sums = [
        F.zeroifnull(F.sum(name).over(prior_ranges)).alias(name) for name in amounts
    ]
    offsets = totals.select("_range", F.struct(*prefix_sums).alias("_carried"))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.col("_carried")[name] + F.sum(name).over(window) for name in amounts
    }
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumns(sums)
        .drop("_range", "_carried")
    )


def with_row_numbers(rows: DataFrame, key: str, workspace: Workspace) -> DataFrame:
    """Materialize the rows with a 0-based ``number``, ordered by their unique ``key``."""
    dtype = "int" if rows.count() < 2**31 else "bigint"
    with Workspace() as temp_workspace:
        numbered = with_running_totals(rows, [key], temp_workspace, number=F.lit(1))
        return workspace.store(
            numbered.withColumn("number", F.expr(f"{dtype}(number - 1)"))
        )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the mode of pre-counted values, choosing the smallest on ties."""
    return F.min_by(value_col, F.struct(-F.col(count_col), value_col))


def _take_top_n_per_group(
    rows: DataFrame, group: Order, order: Order, size: int
) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", place).where(F.col("place") <= size)
