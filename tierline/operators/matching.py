"""Join facts to every matching version, without deduplicating or repairing the history.

Duplicate or overlapping versions produce duplicate facts, which the fact table's uniqueness tests
are meant to catch. Use a ``Timeline`` to get one match per fact.

Either side can be skewed. Facts are salted for keys with many facts. Versions are salted instead
for keys with many versions, such as duplicates written by conflicting runs.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

from tierline.functions.versions import is_open
from tierline.operators.day_ranges import (
    END_DAY,
    FIRST_DAY,
    DayBuckets,
    covers_day,
    build_day_ranges,
)
from tierline.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_join_keys,
    salted_join,
)


def match_current(
    facts: DataFrame, versions: DataFrame, key: str, values: Sequence[Column | str]
) -> DataFrame:
    """Left join each fact to the ``values`` of every open version of its key."""
    current = versions.where(is_open()).select(key, *values)
    hot_fact_keys = find_hot_join_keys(facts, current, [key])
    hot_version_keys = find_hot_keys(current, [key])
    return _join_with_two_sided_salting(
        facts, current, [key], "left", None, hot_fact_keys, hot_version_keys
    )


def match_on_day(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    date_column: str,
    values: Sequence[Column | str],
    *,
    how: str = "left",
    clustered: bool = False,
) -> DataFrame:
    """Join each fact to the ``values`` of every version that covers its ``date_column``.

    ``how`` is ``left`` or ``inner``. Set ``clustered`` if ``versions`` is a table bucketed by the
    key: non-skewed keys then use a separate, unsalted join that avoids shuffling the table.
    Long histories are always joined separately, so they never affect the plan for other keys.
    """
    columns = [*facts.columns, *versions.select(*values).columns]
    ranges = build_day_ranges(versions, key, *values)
    buckets = DayBuckets.of(ranges, key)
    hot_fact_keys = find_hot_join_keys(facts, ranges, [key])
    hot_version_keys = find_hot_keys(ranges, [key]) if buckets else HotKeys()
    facts = buckets.locate(facts, date_column, hot_fact_keys)
    short_histories, long_histories = (
        buckets.split(ranges) if buckets else (ranges, None)
    )
    unbucketed_facts = facts.where(~buckets.is_long())
    branches = []
    if clustered and hot_fact_keys:
        unskewed_facts = unbucketed_facts.where(~hot_fact_keys.is_hot())
        unbucketed_facts = unbucketed_facts.where(hot_fact_keys.is_hot())
        branches.append(
            salted_join(
                unskewed_facts, short_histories, [key], how, covers_day(), HotKeys()
            )
        )
        short_histories = short_histories.where(hot_fact_keys.is_hot())
    branches.append(
        salted_join(
            unbucketed_facts, short_histories, [key], how, covers_day(), hot_fact_keys
        )
    )
    if buckets:
        # Prevent a broadcast: Spark's size estimate ignores the rows added by splitting ranges.
        bucketed_facts = facts.where(buckets.is_long())
        bucketed_ranges = buckets.pieces(long_histories).hint("merge")
        branches.append(
            _join_with_two_sided_salting(
                bucketed_facts,
                bucketed_ranges,
                buckets.join_keys,
                how,
                covers_day(),
                hot_fact_keys,
                hot_version_keys,
            )
        )
    return reduce(DataFrame.union, (branch.select(columns) for branch in branches))


def _join_with_two_sided_salting(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
    hot_fact_keys: HotKeys,
    hot_version_keys: HotKeys,
) -> DataFrame:
    """Join with facts salted for ``hot_fact_keys`` and versions salted for ``hot_version_keys``."""
    if not hot_version_keys:
        return salted_join(facts, versions, keys, how, condition, hot_fact_keys)
    has_version_skew = hot_version_keys.is_hot()
    skewed_versions = versions.where(has_version_skew)
    affected_facts = facts.where(has_version_skew)
    joined = salted_join(
        facts.where(~has_version_skew),
        versions.where(~has_version_skew),
        keys,
        how,
        condition,
        hot_fact_keys,
    )
    joined = joined.unionByName(
        salted_join(
            skewed_versions, affected_facts, keys, "inner", condition, hot_version_keys
        )
    )
    if how == "inner":
        return joined
    coverage = skewed_versions.select(
        *keys, *([] if condition is None else [FIRST_DAY, END_DAY])
    ).distinct()
    unmatched = salted_join(
        affected_facts, coverage, keys, "left_anti", condition, hot_fact_keys
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)
