"""Day-range representation of versions, shared by all point-in-time joins.

A version covers the dates from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); a null
bound means unbounded. A fact dated on the day of a change therefore matches the new version, and
a version that opens and closes on the same day covers no days.

Facts are equi-joined to ranges on the key and filtered by day, which is cheap for keys with few
versions. Keys with more than ``spark.tierline.longHistoryRows`` versions are split into date
buckets that become part of the join key, so a fact is only compared with ranges near its date.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
    zeroifnull,
)

from tierline.functions.time import to_epoch_day
from tierline.operators.skew import HotKeys, find_hot_join_keys, salted_join
from tierline.scratch import materialize_if_nonempty
from tierline.session import LONG_HISTORY_ROWS_CONF, get_threshold

FIRST_DAY = "_first_day"
END_DAY = "_end_day"
DAY = "_day"
BUCKET = "_bucket"

# Sentinel epoch days outside the valid date range. Undated facts sort before every version.
UNDATED = -1_000_000_001
DAWN = -1_000_000_000
FOREVER = 1_000_000_000

_BUCKET_DAYS = 32
# Bucket limit on each side of a key's median bucket, and distinct dates per extra bucket allowed.
_BUCKET_REACH, _DATES_PER_BUCKET = 256, 8
_NO_BUCKET = FOREVER
_FIRST_BUCKET, _LAST_BUCKET = _LAYOUT = "_first_bucket", "_last_bucket"


def build_day_ranges(versions: DataFrame, key: str, *values: Column | str) -> DataFrame:
    """Return the key, day range and ``values`` of each version that covers at least one day."""
    return versions.select(
        key,
        coalesce(to_epoch_day("valid_from"), lit(DAWN)).alias(FIRST_DAY),
        coalesce(to_epoch_day("valid_to"), lit(FOREVER)).alias(END_DAY),
        *values,
    ).where(col(FIRST_DAY) < col(END_DAY))


def build_unbounded_ranges(df: DataFrame, key: str, *values: Column | str) -> DataFrame:
    """Build ranges that match every fact for the key, including undated facts."""
    return df.select(
        key, lit(UNDATED).alias(FIRST_DAY), lit(FOREVER).alias(END_DAY), *values
    )


def covers_day() -> Column:
    """Return the range join condition for facts prepared by ``DayBuckets.locate``."""
    return (col(FIRST_DAY) <= col(DAY)) & (col(DAY) < col(END_DAY))


@dataclass(frozen=True)
class DayBuckets:
    """Date buckets for long-history keys. ``layout`` has one row per such key, if there are any."""

    key: str
    layout: DataFrame | None = None

    @classmethod
    def of(cls, ranges: DataFrame, key: str) -> "DayBuckets":
        """Compute bucket bounds for each long history from its versions' start and end dates.

        Buckets are limited to a span around the median of the key's distinct dates, so a sentinel
        such as 9999-12-31 counts once however many versions use it. The first and last buckets
        are unbounded, so outlier dates do not add buckets.
        """
        threshold = get_threshold(ranges.sparkSession, LONG_HISTORY_ROWS_CONF)
        counts = (
            ranges.where(col(key).isNotNull()).groupBy(key).agg(count("*").alias(DAY))
        )
        long_history_keys = materialize_if_nonempty(
            counts.where(col(DAY) > threshold).select(key)
        )
        if long_history_keys is None:
            return cls(key)

        day = col(DAY)
        bucket = col(BUCKET)
        key_window = Window.partitionBy(key)
        median = percentile_approx(bucket, 0.5).over(key_window)
        max_distance = _BUCKET_REACH + count("*").over(key_window) / _DATES_PER_BUCKET
        layout = (
            salted_join(
                ranges.select(key, FIRST_DAY, END_DAY),
                long_history_keys,
                [key],
                "left_semi",
            )
            .select(key, explode(array(FIRST_DAY, END_DAY)).alias(DAY))
            .distinct()
            .withColumn(BUCKET, when(F.abs(day) < FOREVER, floor(day / _BUCKET_DAYS)))
            .withColumn(
                BUCKET, when(F.abs(bucket - median) <= max_distance, bucket.cast("int"))
            )
            .groupBy(key)
            .agg(zeroifnull(F.min(bucket)), zeroifnull(F.max(bucket)))
        )
        return cls(key, materialize_if_nonempty(layout.toDF(key, *_LAYOUT)))

    def __bool__(self) -> bool:
        return self.layout is not None

    @property
    def join_keys(self) -> list[str]:
        return [self.key, BUCKET] if self else [self.key]

    def is_long(self) -> Column:
        """Return whether a bucketed fact or range belongs to a long history."""
        return col(BUCKET) != _NO_BUCKET if self else lit(False)

    def locate(
        self, facts: DataFrame, date_column: str, hot_keys: HotKeys
    ) -> DataFrame:
        """Add the epoch day and bucket of ``date_column`` to each fact."""
        facts = facts.withColumn(DAY, coalesce(to_epoch_day(date_column), lit(UNDATED)))
        if not self:
            return facts
        with_layout = salted_join(facts, self.layout, [self.key], "left", hot=hot_keys)
        return with_layout.withColumn(BUCKET, _day_bucket(col(DAY))).drop(*_LAYOUT)

    def cut(
        self,
        ranges: DataFrame,
        merge_ranges: Callable[[DataFrame], DataFrame] = lambda ranges: ranges,
    ) -> DataFrame:
        """Split the ranges of long histories at bucket boundaries.

        ``merge_ranges`` may merge ranges that cover the same days. This caps the ranges per bucket
        at the number of possible start and end day pairs, however many versions the key has.
        """
        if not self:
            return ranges
        short_histories, long_histories = self.split(ranges)
        return self.unite(
            short_histories, merge_ranges(self.pieces(merge_ranges(long_histories)))
        )

    def split(self, ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the short-history ranges and the long-history ranges as separate DataFrames."""
        hot_keys = find_hot_join_keys(ranges, self.layout, [self.key])
        join_types = ("left_anti", "left_semi")
        return tuple(
            salted_join(ranges, self.layout, [self.key], how, hot=hot_keys)
            for how in join_types
        )

    def pieces(self, long_histories: DataFrame) -> DataFrame:
        """Explode long-history ranges to one row per overlapping bucket, clipped to its bounds."""
        bucket = col(BUCKET)
        first_day = col(FIRST_DAY)
        end_day = col(END_DAY)
        bucket_start = bucket * _BUCKET_DAYS
        clipped_bounds = {
            FIRST_DAY: greatest(
                first_day, when(bucket > col(_FIRST_BUCKET), bucket_start)
            ),
            END_DAY: least(
                end_day, when(bucket < col(_LAST_BUCKET), bucket_start + _BUCKET_DAYS)
            ),
        }
        return (
            salted_join(long_histories, self.layout, [self.key])
            .withColumn(
                BUCKET,
                explode(sequence(_day_bucket(first_day), _day_bucket(end_day - 1))),
            )
            .withColumns(clipped_bounds)
            .drop(*_LAYOUT)
        )

    @staticmethod
    def unite(short_histories: DataFrame, bucketed_ranges: DataFrame) -> DataFrame:
        """Union unsplit short-history ranges with bucketed long-history ranges for ``join``."""
        return short_histories.withColumn(BUCKET, lit(_NO_BUCKET)).unionByName(
            bucketed_ranges
        )

    def join(
        self, facts: DataFrame, ranges: DataFrame, how: str, hot_keys: HotKeys
    ) -> DataFrame:
        """Join facts from ``locate`` to the ranges from ``cut`` that cover their day."""
        joined = salted_join(facts, ranges, self.join_keys, how, covers_day(), hot_keys)
        return joined.drop(DAY, BUCKET, FIRST_DAY, END_DAY)


def _day_bucket(day: Column) -> Column:
    bucket = floor(day / _BUCKET_DAYS).cast("int")
    clamped = least(greatest(bucket, _FIRST_BUCKET), _LAST_BUCKET)
    return when(col(_FIRST_BUCKET).isNull(), _NO_BUCKET).otherwise(clamped)
