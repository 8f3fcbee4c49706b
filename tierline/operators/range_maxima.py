"""Maximum value over the ranges covering a day, at a cost independent of how much they overlap.

Days are the leaves of a segment tree. Any range decomposes into at most two nodes per level, and a
day has one ancestor per level. An aggregation computes the maximum per node, and an equi-join
matches each day to its ancestors. Both shuffle by node, which distributes even a single key's
ranges across all tasks, and distant sentinel dates cost no more than other dates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    lit,
    sequence,
    when,
)

from tierline.operators.day_ranges import END_DAY, FIRST_DAY, FOREVER, UNDATED

NODE = "_node"

# Nodes use binary heap indexing. Day 0 is offset so that all earlier and later days have a leaf.
_LEVELS, _DAY_ZERO = 31, 3 << 30


def compute_covering_max(ranges: DataFrame, key: str, value: Column) -> DataFrame:
    """Compute the maximum value of the covering ranges for each key and range boundary.

    The boundary day is in ``_first_day`` and the maximum in ``greatest``, which is null if no range
    covers the day. Each key also gets a row for the lower sentinel ``UNDATED``.
    """
    bounds = explode(array(lit(UNDATED), FIRST_DAY, END_DAY)).alias(FIRST_DAY)
    boundary_days = (
        ranges.select(key, bounds).where(col(FIRST_DAY) < FOREVER).distinct()
    )
    return (
        _explode_levels(boundary_days)
        .withColumn(NODE, _ancestor_node(col(FIRST_DAY)))
        .join(compute_node_maxima(ranges, key, value), [key, NODE], "left")
        .where("greatest IS NOT NULL OR _level = 0")
        .groupBy(key, FIRST_DAY)
        .agg(F.max("greatest").alias("greatest"))
    )


def compute_node_maxima(ranges: DataFrame, key: str, value: Column) -> DataFrame:
    """Decompose ranges into tree nodes and return the ``greatest`` value per key and ``_node``."""
    start = _ancestor_node(col(FIRST_DAY) - 1) + 1
    end = _ancestor_node(col(END_DAY))
    # Only the outermost nodes can have a sibling outside the range. A parent covers all the others.
    edge_nodes = array(when(start % 2 == 1, start), when(end % 2 == 1, end - 1))
    return (
        _explode_levels(ranges)
        .where(start < end)
        .select(key, explode(edge_nodes).alias(NODE), value.alias("greatest"))
        .where(col(NODE).isNotNull())
        .groupBy(key, NODE)
        .agg(F.max("greatest").alias("greatest"))
    )


def _explode_levels(df: DataFrame) -> DataFrame:
    return df.withColumn("_level", explode(sequence(lit(0), lit(_LEVELS - 1))))


def _ancestor_node(day: Column) -> Column:
    return call_function("shiftright", day.cast("bigint") + _DAY_ZERO, col("_level"))
