"""Order reply trees depth-first without loading a whole conversation into one task.

An Euler tour enters and exits each message once, and each step's predecessor can be derived from
the message's siblings and replies. Pointer jumping then ranks the steps in a logarithmic number of
joins. No two steps share a predecessor, so these joins have no hot keys.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.llm.tasks import find_hot_keys
from tallyrank.sources.scratch import Workspace

_TURNS_PER_RANGE = 4096
_JUMPS_PER_ROUND = 3


def reply_order(messages: DataFrame, workspace: Workspace) -> DataFrame:
    """Add ``position`` and ``depth`` to materialized ``(conv_id, at, parent)`` rows.

    ``at`` is the sort key within a conversation, a struct whose first field is ``turn``. ``parent``
    is an earlier ``at`` or null. Positions and depths are zero-based; earlier siblings come first.
    """
    tour_lengths = messages.groupBy("conv_id").agg((2 * F.count("*")).alias("n_steps"))
    steps = workspace.store(
        find_hot_keys(messages, "conv_id").join(
            _build_euler_tour(messages), tour_lengths
        )
    )
    finished, jump_distance = steps.limit(0), 1
    # A conversation is excluded from later rounds once the jump distance covers its whole tour.
    for _ in range(_count_required_rounds(tour_lengths)):
        updated = steps
        for _ in range(_JUMPS_PER_ROUND):
            updated = _jump(updated, steps)
        updated = workspace.store(updated)
        jump_distance = jump_distance * (_JUMPS_PER_ROUND + 1)
        finished = finished.unionByName(
            updated.where(F.col("n_steps") <= jump_distance)
        )
        steps = updated.where(F.col("n_steps") > jump_distance)
    positions = finished.where("step.enters").selectExpr(
        "conv_id",
        "step.at",
        "n_entered - 1 AS position",
        "n_entered - n_left - 1 AS depth",
    )
    return messages.join(positions, ["conv_id", "at"])


def with_previous(messages: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``previous``, the preceding ``at`` in each group. Turn ranges are sorted separately."""
    key = [*group_cols, "range"]
    bucketed = messages.withColumn("range", F.expr(f"at.turn DIV {_TURNS_PER_RANGE}"))
    previous_range_max = F.lag(F.max("at")).over(
        Window.partitionBy(*group_cols).orderBy("range")
    )
    boundaries = bucketed.groupBy(*key).agg(previous_range_max.alias("carried"))
    previous_in_range = F.lag("at").over(Window.partitionBy("key").orderBy("at"))
    # Join on a struct so that the key fields are compared null-safely.
    joined = bucketed.withColumn("key", F.struct(*key)).join(
        boundaries.select(F.struct(*key).alias("key"), "carried"), "key"
    )
    return joined.select(
        *messages.columns, F.coalesce(previous_in_range, "carried").alias("previous")
    )


def _count_required_rounds(tour_lengths: DataFrame) -> int:
    max_steps = tour_lengths.agg(F.max("n_steps")).first()[0] or 0
    return next(
        n for n in itertools.count() if (_JUMPS_PER_ROUND + 1) ** n >= max_steps
    )


def _build_euler_tour(messages: DataFrame) -> DataFrame:
    """Build each message's enter and exit steps, with their predecessors and initial counts."""

    def step_sql(at_col: str, is_entry: bool) -> str:
        return (
            f"if({at_col} IS NULL, NULL, struct({at_col} AS at, {is_entry} AS enters))"
        )

    last_replies = messages.groupBy("conv_id", F.col("parent").alias("answered")).agg(
        F.max("at").alias("last_reply")
    )
    nodes = with_previous(messages, ["conv_id", "parent"]).join(
        last_replies.withColumnRenamed("answered", "at"), ["conv_id", "at"], "left"
    )
    enter_sql = f"{step_sql('at', True)}, coalesce({step_sql('previous', False)}, {step_sql('parent', True)})"
    exit_sql = f"{step_sql('at', False)}, coalesce({step_sql('last_reply', False)}, {step_sql('at', True)})"
    stack_sql = f"stack(2, {enter_sql}, 1L, 0L, {exit_sql}, 0L, 1L) AS (step, before, n_entered, n_left)"
    return nodes.selectExpr("conv_id", stack_sql)


def _jump(steps: DataFrame, jump_table: DataFrame) -> DataFrame:
    """Follow each step's predecessor pointer and add its counts. Finished steps self-match."""
    predecessors = jump_table.selectExpr(
        "conv_id", "step AS target", "struct(before, n_entered, n_left) AS earlier"
    )
    keyed_steps = steps.withColumn("target", F.coalesce("before", "step"))
    return keyed_steps.join(predecessors, ["conv_id", "target"]).selectExpr(
        "conv_id",
        "step",
        "n_steps",
        "if(before IS NULL, NULL, earlier.before) AS before",
        *(
            f"{col} + if(before IS NULL, 0, earlier.{col}) AS {col}"
            for col in ("n_entered", "n_left")
        ),
    )
