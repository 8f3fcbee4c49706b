"""Aggregate a measure by a dimension attribute's current (Type 1) and historical (Type 2) value."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, when

from tierline.functions.values import fill_null, total
from tierline.functions.versions import is_open
from tierline.operators.day_ranges import (
    DAY,
    END_DAY,
    FIRST_DAY,
    FOREVER,
    UNDATED,
    DayBuckets,
    build_day_ranges,
    build_unbounded_ranges,
)
from tierline.operators.skew import HotKeys, find_hot_join_keys

UNATTRIBUTED = "Deleted / Unresolved"


@dataclass(frozen=True)
class AttributionSpec:
    """Column names: the join ``key``, the dimension ``attribute``, and the fact date and measure."""

    key: str
    attribute: str
    fact_date: str
    measure: str


def compare_attributions(
    facts: DataFrame, versions: DataFrame, spec: AttributionSpec
) -> DataFrame:
    """Aggregate facts under Type 1 and Type 2 attribution, with the ``pivot_by_scd_type`` schema.

    A fact counts once per open version of its key (Type 1) and once per version that covers its
    date (Type 2). The attribute is cast to string, and totals have two decimal places.

    Both types share one join. To avoid fan-out on hot keys and long histories, their facts are
    pre-aggregated by day and multiplied by the number of versions in each range.
    """
    facts = facts.select(spec.key, spec.fact_date, spec.measure, lit(1))
    facts = facts.toDF("key", "date", "amount", "facts")
    value = col(spec.attribute).cast("string").alias("value")
    versions = versions.select(
        col(spec.key).alias("key"), value, "valid_from", "valid_to"
    )
    ranges = _build_scd_ranges(versions)
    buckets = DayBuckets.of(build_day_ranges(versions, "key"), "key")
    hot_keys = find_hot_join_keys(facts, ranges, ["key"])

    facts = buckets.locate(facts, "date", hot_keys).drop("date")
    sums = F.sum("amount").alias("amount"), F.sum("facts").alias("facts")
    if buckets or hot_keys:
        is_skewed = buckets.is_long() | hot_keys.is_hot()
        daily_totals = (
            facts.where(is_skewed).groupBy(*buckets.join_keys, DAY).agg(*sums)
        )
        facts = facts.where(~is_skewed).unionByName(daily_totals)

    copies = col("copies")
    totals = (
        buckets.join(facts, buckets.cut(ranges, _sum_range_copies), "left", HotKeys())
        .fillna({"scd_type": 1, "copies": 1})
        .groupBy("value", "scd_type", "copies")
        .agg(*sums)
        .withColumns({"amount": col("amount") * copies, "facts": col("facts") * copies})
    )
    return pivot_by_scd_type(totals, "value").withColumnRenamed("value", spec.attribute)


def pivot_by_scd_type(totals: DataFrame, attribute: str) -> DataFrame:
    """Pivot rows of (attribute, ``scd_type``, ``amount``, ``facts``) to one row per value.

    The output columns are the attribute, ``total_type1``, ``total_type2``,
    ``misattribution_amount`` (Type 2 minus Type 1), ``count_type1`` and ``count_type2``. Type 1
    reports facts with a null attribute as ``Deleted / Unresolved``; Type 2 excludes them.
    """
    is_type1 = col("scd_type") == 1

    def count_facts(condition: Column) -> Column:
        return F.sum(when(condition, col("facts")).otherwise(0))

    return (
        totals.where(is_type1 | col(attribute).isNotNull())
        .groupBy(fill_null(attribute, UNATTRIBUTED).alias(attribute))
        .agg(
            total("amount", is_type1).alias("total_type1"),
            total("amount", ~is_type1).alias("total_type2"),
            (total("amount", ~is_type1) - total("amount", is_type1)).alias(
                "misattribution_amount"
            ),
            count_facts(is_type1).alias("count_type1"),
            count_facts(~is_type1).alias("count_type2"),
        )
    )


def _build_scd_ranges(versions: DataFrame) -> DataFrame:
    """Build Type 1 and Type 2 ranges. Keys with no open version get a null-valued Type 1 range."""
    type1 = lit(1).alias("scd_type")
    is_current = col(END_DAY) == FOREVER
    closed_keys = (
        versions.groupBy("key").agg(bool_or(is_open()).alias("open")).where("NOT open")
    )
    return (
        build_day_ranges(versions, "key", "value")
        .withColumn(
            "scd_type", explode(when(is_current, lit([1, 2])).otherwise(lit([2])))
        )
        .withColumn(
            FIRST_DAY, when(col("scd_type") == 1, UNDATED).otherwise(col(FIRST_DAY))
        )
        .unionByName(
            build_unbounded_ranges(closed_keys, "key", type1), allowMissingColumns=True
        )
        .withColumn("copies", lit(1))
    )


def _sum_range_copies(ranges: DataFrame) -> DataFrame:
    group_columns = [name for name in ranges.columns if name != "copies"]
    return ranges.groupBy(*group_columns).agg(F.sum("copies").alias("copies"))
