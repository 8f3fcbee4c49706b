"""Resolve a single effective version per key and day, even if the history is inconsistent.

Overlaps are resolved on the dimension side, before the facts are joined. A point-in-time lookup is
then a single join that does not fan out and needs no deduplication afterwards.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    collect_list,
    concat,
    date_from_unix_date,
    desc,
    explode,
    expr,
    get,
    inline,
    lag,
    last,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tierline.functions.time import EPOCH
from tierline.functions.values import differs
from tierline.functions.versions import VERSION_ORDER_COLUMNS
from tierline.operators.day_ranges import (
    END_DAY,
    FIRST_DAY,
    FOREVER,
    UNDATED,
    DayBuckets,
    build_day_ranges,
)
from tierline.operators.range_maxima import compute_covering_max
from tierline.operators.ranking import last_per_key
from tierline.operators.skew import HotKeys, find_hot_join_keys, prefilter_for_join
from tierline.scratch import materialize

VERSION, CURRENT = "version", "current"


@dataclass(frozen=True)
class Timeline:
    """Non-overlapping spans of days that cover all time for each key.

    A span has two structs: ``version``, the effective version or null if there is none, and
    ``current``, the key's open version. A key has at most one span per calendar day, which
    bounds the size of window partitions by key.
    """

    spans: DataFrame
    buckets: DayBuckets

    @classmethod
    def of(
        cls,
        versions: DataFrame,
        key: str,
        columns: Sequence[str],
        precedence: Sequence[str] = VERSION_ORDER_COLUMNS,
    ) -> "Timeline":
        """Build a timeline, resolving overlaps to the version with the highest ``precedence``.

        The ``version`` and ``current`` structs contain the given ``columns``.
        """
        ranges = build_day_ranges(
            versions, key, *precedence, struct(*columns).alias(VERSION)
        )
        ranges = ranges.where(col(key).isNotNull())
        buckets = DayBuckets.of(ranges, key)
        if not buckets:
            return cls(_build_short_history_spans(ranges, key, precedence), buckets)
        short_histories, long_histories = buckets.split(ranges)
        bucketed_spans = materialize(
            buckets.pieces(_build_long_history_spans(long_histories, key, precedence))
        )
        return cls(
            buckets.unite(
                _build_short_history_spans(short_histories, key, precedence),
                bucketed_spans,
            ),
            buckets,
        )

    @property
    def key(self) -> str:
        return self.buckets.key

    def stored(self) -> "Timeline":
        """Materialize the timeline for reuse across several batches of facts."""
        return replace(self, spans=materialize(self.spans))

    def for_batch(self, facts: DataFrame) -> "Timeline":
        """Prefilter the timeline for lookups of ``facts`` or any subset of them."""
        return replace(self, spans=prefilter_for_join(self.spans, facts, self.key))

    def with_neighbours(self) -> "Timeline":
        """Add the structs ``earlier`` and ``later``: the previous and next distinct versions."""
        spans = self.spans
        for name, order_by in (("earlier", asc(FIRST_DAY)), ("later", desc(FIRST_DAY))):
            window = Window.partitionBy(self.key).orderBy(order_by)
            adjacent = lag(VERSION).over(window)
            spans = spans.withColumn(
                name, when(differs(adjacent, col(VERSION)), adjacent)
            )
            spans = spans.withColumn(name, last(name, ignorenulls=True).over(window))
        return replace(self, spans=spans)

    def lookup(
        self, facts: DataFrame, date_col: str, hot: HotKeys | None = None
    ) -> DataFrame:
        """Join each fact to its ``version`` as of ``date_col``, and to the ``current`` version.

        If the facts are expensive to compute, pass the ``hot`` keys of their source table.
        """
        if hot is None:
            hot = find_hot_join_keys(facts, self.spans, [self.key])
        return self.buckets.join(
            self.buckets.locate(facts, date_col, hot), self.spans, "left", hot
        )

    def turns(self) -> DataFrame:
        """Return each span's start ``day``, ``version`` and previous version (``before``)."""
        prev_version = lag(VERSION).over(
            Window.partitionBy(self.key).orderBy(FIRST_DAY)
        )
        day = date_from_unix_date(FIRST_DAY)
        return self.spans.select(
            self.key, day.alias("day"), prev_version.alias("before"), VERSION
        )

    def on_days(self, days: Sequence[date]) -> DataFrame:
        """Return the spans covering any of the ascending days. Each covers ``days[start:stop]``."""
        return self.spans.select(
            self.key,
            _count_before(days, FIRST_DAY).alias("start"),
            _count_before(days, END_DAY).alias("stop"),
            VERSION,
        ).where(col("start") < col("stop"))

    def transitions(self, days: Sequence[date], state: Column) -> DataFrame:
        """Count ``keys`` by ``state`` on each ``day`` and on the previous listed day (``before``).

        ``state`` is an expression over ``version``. Spans are aggregated before being exploded
        into days, so the work does not grow with the number of days.
        """
        prev_state = lag("state").over(Window.partitionBy(self.key).orderBy("start"))
        position = col("position")
        return (
            self.on_days(days)
            .withColumn("state", state)
            .withColumn("before", prev_state)
            .groupBy("start", "stop", "before", "state")
            .count()
            .withColumn("position", explode(sequence("start", col("stop") - 1)))
            .where(position > 0)
            .groupBy(
                lit(list(days))[position].alias("day"),
                when(position == col("start"), col("before"))
                .otherwise(col("state"))
                .alias("before"),
                "state",
            )
            .agg(F.sum("count").alias("keys"))
        )


def _count_before(days: Sequence[date], bound_col: str) -> Column:
    cases = (
        f"WHEN {bound_col} <= {(day - EPOCH).days} THEN {n}"
        for n, day in enumerate(days)
    )
    return expr(f"CASE {' '.join(cases)} ELSE {len(days)} END")


def _build_long_history_spans(
    ranges: DataFrame, key: str, precedence: Sequence[str]
) -> DataFrame:
    """Build spans for histories of any length, combining versions only through aggregations."""
    ranges = materialize(last_per_key(ranges, [key, FIRST_DAY, END_DAY], precedence))
    sort_key = struct(*precedence, VERSION)
    open_ranges = ranges.where(col(END_DAY) == FOREVER)
    current_versions = open_ranges.groupBy(key).agg(
        F.max(sort_key)[VERSION].alias(CURRENT)
    )
    # The window sees one row per key and date, regardless of how many versions the key has.
    window = Window.partitionBy(key).orderBy(FIRST_DAY)
    effective = col("greatest")
    return (
        compute_covering_max(ranges, key, sort_key)
        .withColumn("is_turn", differs(effective, lag(effective).over(window)))
        .where(col("is_turn") | (col(FIRST_DAY) == UNDATED))
        .withColumn(END_DAY, lead(FIRST_DAY, 1, FOREVER).over(window))
        .join(current_versions, key, "left")
        .select(key, FIRST_DAY, END_DAY, effective[VERSION].alias(VERSION), CURRENT)
    )


def _build_short_history_spans(
    ranges: DataFrame, key: str, precedence: Sequence[str]
) -> DataFrame:
    """Split each history at its range boundaries and keep the highest-precedence version per span.

    A key's ranges are collected, so there must be at most ``spark.tierline.longHistoryRows``.
    """
    precedence_window = Window.partitionBy(key).orderBy(*map(desc, precedence))
    full_frame = precedence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sorted_ranges = col("stack")
    edges = col("edges")
    bounds = concat(
        sorted_ranges[FIRST_DAY], sorted_ranges[END_DAY], lit([UNDATED, FOREVER])
    )

    def get_version_as_of(day: Column) -> Column:
        covering = F.filter(
            sorted_ranges, lambda r: (r[FIRST_DAY] <= day) & (day < r[END_DAY])
        )
        return get(covering, 0)[VERSION]

    def build_span(start: Column, end: Column) -> Column:
        return struct(
            start.alias(FIRST_DAY),
            end.alias(END_DAY),
            get_version_as_of(start).alias(VERSION),
        )

    n_spans = size(edges) - 1
    return (
        ranges.select(
            key,
            collect_list(struct(FIRST_DAY, END_DAY, VERSION))
            .over(full_frame)
            .alias("stack"),
            lag(FIRST_DAY).over(precedence_window).isNull().alias("heads_group"),
        )
        .where("heads_group")
        .withColumn("edges", sort_array(array_distinct(bounds)))
        .withColumn(CURRENT, get_version_as_of(lit(FOREVER - 1)))
        .select(
            key,
            inline(
                zip_with(
                    F.slice(edges, 1, n_spans), F.slice(edges, 2, n_spans), build_span
                )
            ),
            CURRENT,
        )
    )
