"""Split intervals at the change points of a second history with the same key.

Keys with few changes are joined on the key and filtered for overlap. For a long history, that
would compare every interval with every change. Instead, its changes are numbered, a single sort
finds the step numbers at both endpoints of each interval, and an equi-join on key and step number
produces only the rows that become output segments.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from tierline.functions.versions import ends_after, is_open
from tierline.operators.ordered import OrderedRows, count_before, next_row
from tierline.operators.skew import HotKeys, salted_join
from tierline.scratch import materialize, materialize_if_nonempty
from tierline.session import (
    LONG_HISTORY_ROWS_CONF,
    get_threshold,
    get_shuffle_partitions,
)

_STEPS_PER_BLOCK = 65_536

# Sort order for equal timestamps: interval ends, then changes, then interval starts.
_INTERVAL_END, _CHANGE, _INTERVAL_START = range(3)


def overlay_changes(
    intervals: DataFrame,
    changes: OrderedRows,
    key: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Split distinct, non-empty intervals at their key's changes.

    ``changes`` has a ``valid_from`` timestamp and a ``state``. Each segment has its interval's
    columns with ``valid_from`` and ``valid_to`` clipped, the ``state`` in effect throughout it
    and that change's timestamp, ``state_from``; both are null before a key's first change. If the
    intervals are expensive to compute, pass the ``hot_keys`` of their source table.
    """
    steps = materialize(_build_steps(changes, key))
    threshold = get_threshold(steps.sparkSession, LONG_HISTORY_ROWS_CONF)
    long_history_keys = materialize_if_nonempty(
        steps.where(col("step") == threshold + 1).select(key)
    )
    if long_history_keys is None:
        joined = _join_steps_by_key(intervals, steps, key, hot_keys)
    else:
        intervals = materialize(intervals)
        short_histories, long_histories = (
            [
                salted_join(df, long_history_keys, [key], how)
                for df in (intervals, steps)
            ]
            for how in ("left_anti", "left_semi")
        )
        joined = _join_steps_by_key(*short_histories, key, hot_keys).unionByName(
            _join_steps_by_number(*long_histories, key)
        )
    clipped_bounds = {
        "valid_from": greatest("valid_from", "state_from"),
        "valid_to": least("valid_to", "state_to"),
    }
    return joined.withColumns(clipped_bounds).drop("step", "state_to")


def _build_steps(changes: OrderedRows, key: str) -> DataFrame:
    """Build the numbered periods between a key's changes. Step 0 ends at the first change."""
    initial_step = struct(
        lit(0).alias("step"),
        lit(None).alias("state_from"),
        col("valid_from").alias("state_to"),
        lit(None).alias("state"),
    )
    change_step = struct(
        (col("_earlier") + 1).alias("step"),
        col("valid_from").alias("state_from"),
        col("_next.valid_from").alias("state_to"),
        "state",
    )
    steps = when(col("_earlier") == 0, array(initial_step, change_step))
    return (
        changes.scan(_next=next_row("valid_from"), _earlier=count_before())
        .rows()
        .select(key, inline(steps.otherwise(array(change_step))))
    )


def _join_steps_by_key(
    intervals: DataFrame, steps: DataFrame, key: str, hot_keys: HotKeys | None
) -> DataFrame:
    start = col("state_from")
    end = col("state_to")
    overlaps = (start.isNull() | ends_after(start)) & (
        end.isNull() | (end > col("valid_from"))
    )
    return salted_join(intervals, steps, [key], "left", overlaps, hot_keys)


def _join_steps_by_number(
    intervals: DataFrame, steps: DataFrame, key: str
) -> DataFrame:
    """Join on key and step number, exploding in blocks to spread long intervals across tasks."""
    first_step = col("first_step")
    last_step = col("last_step")
    block_start = explode(sequence(first_step, last_step, lit(_STEPS_PER_BLOCK)))
    block_end = least(last_step, col("block") + (_STEPS_PER_BLOCK - 1))
    interval_steps = (
        _with_step_range(intervals, steps, key)
        .withColumn("block", block_start)
        .repartition(get_shuffle_partitions(steps.sparkSession), "interval", "block")
        .select("interval.*", explode(sequence("block", block_end)).alias("step"))
    )
    return salted_join(materialize(interval_steps), steps, [key, "step"])


def _with_step_range(intervals: DataFrame, steps: DataFrame, key: str) -> DataFrame:
    """Find each interval's first and last step by counting changes sorted before its endpoints."""
    not_open = lit(False)
    endpoints = stack(
        lit(2),
        *(not_open, col("valid_from"), lit(_INTERVAL_START)),
        *(is_open(), col("valid_to"), lit(_INTERVAL_END)),
    )
    order = ["beyond_all", "moment", "kind"]
    events = intervals.select(
        key, endpoints.alias(*order), struct("*").alias("interval")
    ).union(
        steps.where("step > 0").select(
            key, not_open, "state_from", lit(_CHANGE), lit(None)
        )
    )
    return (
        OrderedRows.of(events, [key], [*order, "interval"])
        .scan(step=count_before(col("kind") == _CHANGE))
        .rows()
        .where(col("kind") != _CHANGE)
        .groupBy("interval")
        .agg(F.min("step").alias("first_step"), F.max("step").alias("last_step"))
    )
