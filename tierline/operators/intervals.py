"""Inspect, repair and merge the validity intervals of a history table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
)

from tierline.functions.time import timestamp_literal
from tierline.functions.values import (
    all_matching_conditions,
    differs,
    pair_old_and_new_values,
)
from tierline.functions.versions import (
    VERSION_ORDER_COLUMNS,
    ends_after,
    has_duration,
    is_valid_at,
    is_open,
)
from tierline.operators.ordered import (
    OrderedRows,
    count_all,
    count_before,
    next_row,
    max_before,
    previous,
)
from tierline.operators.ranking import last_per_key


def get_versions_as_of(versions: DataFrame, key: str, as_of: datetime) -> DataFrame:
    """Return the version valid at ``as_of`` for each key that has one."""
    return last_per_key(
        versions.where(is_valid_at(timestamp_literal(as_of))),
        [key],
        VERSION_ORDER_COLUMNS,
    )


def add_version_numbers(versions: DataFrame, key: str) -> DataFrame:
    """Deduplicate versions and add ``version_no``, starting at 1 for each key."""
    numbered = (
        OrderedRows.of(versions, [key], VERSION_ORDER_COLUMNS)
        .scan(version_no=count_before())
        .rows()
    )
    return numbered.withColumn("version_no", (col("version_no") + 1).cast("int"))


def faults(versions: DataFrame, key: str) -> DataFrame:
    """Validate the history and return one row per version and ``fault`` found.

    The faults are ``repeated``, ``inverted``, ``empty``, ``multiple_open`` and ``overlap``. No
    self-join is needed: a version overlaps another if and only if an earlier version ends after
    it starts, or it ends after the next version starts.
    """
    versions = versions.select("scd_id", key, "valid_from", "valid_to")
    row_checks = {
        "repeated": col("count") > 1,
        "inverted": col("valid_to") < col("valid_from"),
        "empty": col("valid_to") == col("valid_from"),
    }
    ordered = OrderedRows.of(
        versions.where(has_duration()), [key], VERSION_ORDER_COLUMNS
    ).scan(
        reach=max_before(_sortable_end()),
        next=next_row("valid_from"),
        open=count_all(is_open()),
    )
    overlaps_next = col("next").isNotNull() & ends_after(col("next.valid_from"))
    overlaps_earlier = col("reach.open") | (col("reach.valid_to") > col("valid_from"))
    window_checks = {
        "multiple_open": is_open() & (col("open") > 1),
        "overlap": overlaps_earlier | overlaps_next,
    }

    def explode_faults(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
        return df.select(
            "scd_id", key, explode(all_matching_conditions(conditions)).alias("fault")
        )

    version_counts = versions.groupBy(versions.columns).count()
    return explode_faults(version_counts, row_checks).unionByName(
        explode_faults(ordered.rows(), window_checks)
    )


def repair_overlaps(versions: DataFrame, key: str) -> DataFrame:
    """Remove overlaps from the history, flagging shortened versions with ``was_trimmed``.

    Versions with no duration are dropped. Versions with the same start are deduplicated, keeping
    the greatest ``scd_id``. Each remaining version ends no later than the next one starts.
    """
    trimmed_end = least("valid_to", "next.valid_from")
    return (
        OrderedRows.of(
            versions.where(has_duration()), [key], ["valid_from"], tiebreak=["scd_id"]
        )
        .scan(next=next_row("valid_from"))
        .rows()
        .withColumns(
            {
                "valid_to": trimmed_end,
                "was_trimmed": differs(trimmed_end, col("valid_to")),
            }
        )
        .drop("next")
    )


def merge_intervals(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent versions with the same ``keys`` (gaps and islands).

    Each merged interval has ``spell_from``, ``spell_to`` (null if open) and ``version_count``.
    """
    nonempty_versions = versions.where(has_duration()).select(
        *keys, *VERSION_ORDER_COLUMNS, "valid_to"
    )
    follows_gap = coalesce(col("reach.valid_to") < col("valid_from"), lit(False))
    return (
        OrderedRows.of(nonempty_versions, keys, VERSION_ORDER_COLUMNS)
        .scan(reach=max_before(_sortable_end()))
        .scan(gaps=count_before(follows_gap))
        .rows()
        .groupBy(*keys, (col("gaps") + follows_gap.cast("int")).alias("spell"))
        .agg(
            F.min("valid_from").alias("spell_from"),
            when(~bool_or(is_open()), F.max("valid_to")).alias("spell_to"),
            count("*").alias("version_count"),
        )
        .drop("spell")
    )


def get_attribute_changes(
    versions: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per version and attribute that changed since the key's previous version."""
    changes = pair_old_and_new_values("before", attributes)
    return (
        OrderedRows.of(
            versions.select(key, *VERSION_ORDER_COLUMNS, *attributes),
            [key],
            VERSION_ORDER_COLUMNS,
        )
        .scan(before=previous(*attributes))
        .rows()
        .where(col("before").isNotNull())
        .select("scd_id", key, col("valid_from").alias("changed_at"), inline(changes))
        .where(differs(col("old_value"), col("new_value")))
    )


def _sortable_end() -> Column:
    """Return a sort key for ``valid_to`` that orders open versions last."""
    return struct(is_open().alias("open"), "valid_to")
