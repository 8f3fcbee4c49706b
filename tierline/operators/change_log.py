"""Build states and histories from a change log with at-least-once, out-of-order delivery."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, when

from tierline.functions.time import timestamp_literal
from tierline.functions.values import differs
from tierline.functions.versions import ends_at_or_after, surrogate_key
from tierline.operators.ordered import OrderedRows, next_row, previous
from tierline.operators.ranking import last_per_key
from tierline.operators.skew import (
    prefilter_for_join,
    filter_by_batch_keys,
    salted_join,
)
from tierline.scratch import materialize

_SINCE_COLUMN = "_since"


@dataclass(frozen=True)
class ChangeLogSpec:
    """Change log column names. Each key's changes are ordered by ``time``, then ``sequence``."""

    key: str
    time: str = "changed_at"
    sequence: str = "change_id"
    op: str = "op"
    delete_op: str = "D"

    @property
    def order(self) -> list[str]:
        return [self.time, self.sequence]

    def is_delete(self) -> Column:
        return col(self.op).eqNullSafe(self.delete_op)

    def value(self, column: str) -> Column:
        """Return the column's value after the change, or null for a delete."""
        return when(~self.is_delete(), col(column))

    def state(self, columns: Sequence[str]) -> Column:
        """Return a struct of the columns' values after the change, or null for a delete."""
        return when(~self.is_delete(), struct(*columns))


def get_state_changes(
    log: DataFrame, spec: ChangeLogSpec, state: Column
) -> OrderedRows:
    """Return each key's ``state`` transitions, with their timestamps in ``valid_from``.

    The state is null before a key's first change. Changes with the same timestamp are
    deduplicated, keeping the last in sequence.
    """
    events = log.select(
        spec.key,
        col(spec.time).alias("valid_from"),
        spec.sequence,
        state.alias("state"),
    )
    return (
        OrderedRows.of(events, [spec.key], ["valid_from"], tiebreak=[spec.sequence])
        .scan(_before=previous("state"))
        .where(differs(col("state"), col("_before.state")))
    )


def build_versions_from_log(
    log: DataFrame, spec: ChangeLogSpec, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build one SCD2 version per contiguous period in which a key exists with the same tracked values."""
    return (
        get_state_changes(log, spec, spec.state(tracked_columns))
        .scan(_next=next_row("valid_from"))
        .rows()
        .where(col("state").isNotNull())
        .select(
            surrogate_key(col(spec.key), col("valid_from")).alias("scd_id"),
            spec.key,
            "state.*",
            "valid_from",
            col("_next.valid_from").alias("valid_to"),
        )
    )


def get_states_before(
    log: DataFrame, spec: ChangeLogSpec, columns: Sequence[str], cutoffs: Sequence[date]
) -> DataFrame:
    """Return one row per key with ``last_changes``, an array of its last change before each cutoff.

    An element is null if there is no such change; its ``state`` is null for a delete.
    """
    change = struct(*spec.order, spec.state(columns).alias("state"))
    last_changes = (
        F.max(when(col(spec.time) < timestamp_literal(cutoff), change))
        for cutoff in cutoffs
    )
    return log.groupBy(spec.key).agg(array(*last_changes).alias("last_changes"))


def get_newer_changes(
    batch: DataFrame, applied: DataFrame, spec: ChangeLogSpec
) -> DataFrame:
    """Return each key's latest change in the batch if it is newer than all its ``applied`` changes."""
    applied_positions = applied.select(
        spec.key, *spec.order, lit(True).alias("_applied")
    )
    combined = batch.unionByName(
        prefilter_for_join(applied_positions, batch, spec.key), allowMissingColumns=True
    )
    latest = last_per_key(combined, [spec.key], [*spec.order, "_applied"])
    return latest.where(col("_applied").isNull()).drop("_applied")


def get_changes_to_replay(
    log: DataFrame, batch: DataFrame, last_applied: DataFrame, spec: ChangeLogSpec
) -> DataFrame:
    """Return each key's changes from its earliest in ``batch`` onward, plus the preceding change.

    ``last_applied`` holds each key's latest change before the batch. That is sufficient when
    changes arrive in order, so the log is read only for keys with late-arriving changes, if any.
    """
    last_applied_times = last_applied.select(spec.key, spec.time)
    late_keys = (
        _get_earliest_changes(batch, spec)
        .join(last_applied_times, spec.key)
        .where(f"{_SINCE_COLUMN} <= {spec.time}")
    )
    late_keys = materialize(late_keys.drop(spec.time))
    changes = batch.unionByName(last_applied)
    if late_keys.isEmpty():
        return changes
    late_key_log = salted_join(
        filter_by_batch_keys(log, late_keys, spec.key), late_keys, [spec.key]
    )
    is_before = col(spec.time) < col(_SINCE_COLUMN)
    preceding_changes = last_per_key(
        late_key_log.where(is_before), [spec.key], spec.order
    )
    to_replay = (
        late_key_log.where(~is_before)
        .unionByName(preceding_changes)
        .drop(_SINCE_COLUMN)
    )
    return materialize(
        to_replay.unionByName(salted_join(changes, late_keys, [spec.key], "left_anti"))
    )


def reopen_history(
    history: DataFrame,
    open_versions: DataFrame,
    log: DataFrame,
    batch: DataFrame,
    watermark: datetime,
    spec: ChangeLogSpec,
) -> tuple[DataFrame, DataFrame]:
    """Return the changes to replay and the versions to drop to apply ``batch`` to the history.

    The version in effect before a key's earliest new change replaces all its older changes, so a
    key whose new changes are all after ``watermark`` needs only its row in ``open_versions``. The
    log and history are read only for keys with late-arriving changes, back to the earliest one.
    """
    earliest = _get_earliest_changes(batch, spec)
    since = col(_SINCE_COLUMN)
    is_late = since <= timestamp_literal(watermark)
    on_time_keys = earliest.where(~is_late)
    late_keys = earliest.where(is_late)
    versions = filter_by_batch_keys(open_versions, on_time_keys, spec.key)
    if replay_from := late_keys.agg(F.min(since)).first()[0]:
        recent_history = history.where(ends_at_or_after(timestamp_literal(replay_from)))
        versions = versions.unionByName(
            filter_by_batch_keys(recent_history, late_keys, spec.key)
        )
        recent_log = log.where(col(spec.time) >= timestamp_literal(replay_from))
        batch = batch.unionByName(filter_by_batch_keys(recent_log, late_keys, spec.key))

    stale_versions = materialize(
        salted_join(versions, earliest, [spec.key]).where(ends_at_or_after(since))
    )
    initial_states = stale_versions.where(col("valid_from") < since).withColumnRenamed(
        "valid_from", spec.time
    )
    recent_changes = salted_join(batch, earliest, [spec.key]).where(
        col(spec.time) >= since
    )
    changes = recent_changes.unionByName(initial_states, allowMissingColumns=True)
    return changes.select(log.columns), stale_versions.drop(_SINCE_COLUMN)


def _get_earliest_changes(changes: DataFrame, spec: ChangeLogSpec) -> DataFrame:
    """Return each key's earliest change time, materialized so Spark can size it for a broadcast."""
    return materialize(
        changes.groupBy(spec.key).agg(F.min(spec.time).alias(_SINCE_COLUMN))
    )
