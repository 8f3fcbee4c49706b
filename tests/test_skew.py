"""Tests for hot key detection, skew mitigation and physical plans at scale."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    input_file_name,
    lag,
    lead,
    lit,
    nullif,
    spark_partition_id,
    struct,
    xxhash64,
)

from tests.awkward import HOT_CUSTOMER_ID
from tests.helpers import to_multiset, get_physical_plan, settings
from tierline.operators.day_ranges import BUCKET, build_day_ranges
from tierline.operators.matching import match_on_day
from tierline.operators.ordered import (
    OrderedRows,
    count_all,
    count_before,
    next_row,
    max_before,
    previous,
)
from tierline.operators.range_maxima import compute_node_maxima
from tierline.operators.skew import (
    HotKeys,
    find_hot_keys,
    prefilter_for_join,
    salted_join,
)
from tierline.operators.timeline import Timeline
from tierline.plans import reports, serving
from tierline.plans.book import Book
from tierline.session import HOT_KEY_ROWS_CONF

NUM_ROWS = 30_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with key 0 in a third of its rows, using 16 uncoalesced shuffle partitions."""
    skew_conf = {
        HOT_KEY_ROWS_CONF: "500",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_conf):
        yield spark.range(0, NUM_ROWS, numPartitions=32).selectExpr(
            "if(id % 3 = 0, 0, id) AS k", "id"
        )


def get_max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_detects_only_the_hot_key_even_when_null(skewed):
    df = skewed.withColumn("k", nullif("k", lit(0)))
    hot_df = df.where(find_hot_keys(df, ["k"]).is_hot())
    assert to_multiset(hot_df.groupBy("k").count().collect()) == to_multiset(
        [(None, NUM_ROWS // 3)]
    )


def test_detects_thousands_of_hot_keys(spark):
    df = spark.range(3_000 * 30).selectExpr("id % 3000 AS k")
    with settings(spark, {HOT_KEY_ROWS_CONF: "25"}):
        assert df.where(~find_hot_keys(df, ["k"]).is_hot()).isEmpty()


def test_salted_join_handles_maps_and_internal_column_name_collisions(spark, skewed):
    left_df = skewed.selectExpr(
        "k", "id AS _salt", "map(1, id) AS `a.b`", "1 AS _other_k"
    )
    joined_df = salted_join(left_df, spark.range(NUM_ROWS).toDF("k"), ["k"])
    assert (joined_df.columns, joined_df.count()) == (left_df.columns, NUM_ROWS)


@pytest.mark.parametrize(
    "columns", [["k", "id"], ["k"]], ids=["distinct_rows", "exact_copies"]
)
def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, columns):
    left_df = skewed.select(columns)
    right_df = spark.range(NUM_ROWS).selectExpr("id AS k", "-id AS v")
    assert get_max_partition_share(left_df.join(right_df, "k")) > 1 / 3
    assert get_max_partition_share(salted_join(left_df, right_df, ["k"])) < 1 / 7


def test_salt_is_independent_of_row_order_for_task_retries(skewed):
    salt = find_hot_keys(skewed, ["k"]).salt(skewed.columns)
    reordered_df = skewed.sortWithinPartitions(desc("id"))
    assert to_multiset(skewed.select("id", salt).collect()) == to_multiset(
        reordered_df.select("id", salt).collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.range(NUM_ROWS).selectExpr(
        "CAST(id % 9000 AS INT) AS k", "-id AS v"
    )
    salted_df = salted_join(skewed, right_df, ["k"], how)
    assert to_multiset(salted_df.collect()) == to_multiset(
        skewed.join(right_df, "k", how).collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_unique_keys_are_joined_without_a_sort(spark, skewed, how, capsys):
    left_df = skewed.withColumn("k", nullif("k", lit(1)))
    right_df = spark.range(9_000).toDF("k")
    joined_df = salted_join(left_df, right_df, ["k"], how, unique=True)
    assert "Sort" not in get_physical_plan(joined_df, capsys)
    assert to_multiset(joined_df.collect()) == to_multiset(
        left_df.join(right_df, "k", how).collect()
    )


@pytest.mark.parametrize(
    ("rows", "keys", "method"),
    [
        (10**10, 10**3, "BroadcastHashJoin"),
        (10**10, 10**7, "ShuffledHashJoin"),
        (10**10, 10**9, "SortMergeJoin"),
        (10**6, 10**7, "SortMergeJoin"),
    ],
)
def test_unique_key_join_strategy_depends_on_input_sizes(
    spark, rows, keys, method, capsys
):
    left_df = spark.range(rows)
    right_df = spark.range(keys)
    joined_df = salted_join(
        left_df, right_df, ["id"], "left", hot=HotKeys(), unique=True
    )
    assert method in get_physical_plan(joined_df, capsys)


def test_small_batch_prefilters_large_table_with_broadcast_semi_join(spark, capsys):
    table_df = spark.range(5_000_000)
    batch_df = spark.range(3)
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(
        prefilter_for_join(table_df, batch_df, "id"), capsys
    )
    assert prefilter_for_join(table_df, batch_df, "id").count() == 3
    assert prefilter_for_join(table_df, table_df, "id") is table_df


def test_scans_over_sliced_key_match_window_functions(skewed):
    df = skewed.withColumn("v", nullif(xxhash64("id") % 100_000, lit(0)))
    row_filter = ~col("id").between(4_000, 15_000)
    is_positive = col("v") > 0
    ordered_rows = OrderedRows.of(df.union(df), ["k"], ["id"])
    assert get_max_partition_share(ordered_rows.sliced) < 1 / 3
    scanned = ordered_rows.where(row_filter).scan(
        before=previous("v"),
        after=next_row("v"),
        peak=max_before(col("v")),
        so_far=count_before(is_positive),
        in_all=count_all(is_positive),
    )

    window = Window.partitionBy("k").orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.where(row_filter).select(
        "*",
        lag(struct("v")).over(window),
        lead(struct("v")).over(window),
        F.max("v").over(preceding_window),
        count_if(is_positive).over(preceding_window),
        count_if(is_positive).over(Window.partitionBy("k")),
    )
    assert to_multiset(scanned.rows().collect()) == to_multiset(expected_df.collect())


def test_attribution_prunes_loan_columns_and_uses_one_join(spark, small_book, capsys):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(
            reports.tier_migration_matrix(spark, small_book), capsys
        )
    assert re.findall(r"^\(\d+\) (\w*(?:Join|Product))", plan, re.MULTILINE) == [
        "SortMergeJoin"
    ]
    assert (
        "struct<customer_id:bigint,principal_amount:decimal(14,2),origination_date:date>"
        in plan
    )


def test_clustered_history_is_joined_without_a_shuffle(spark, small_book, capsys):
    def count_shuffles(job):
        return len(
            re.findall(
                r"\) Exchange", get_physical_plan(job(spark, small_book), capsys)
            )
        )

    with settings(spark, NO_BROADCAST_CONF):
        assert (
            count_shuffles(serving.asof_join_inner),
            count_shuffles(serving.clustered_asof_join),
        ) == (2, 1)


def test_clustered_table_splits_hot_key_across_files(
    spark, awkward_book, warehouse, as_if_huge
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        serving.clustered_asof_join(spark, awkward_book, warehouse, buckets=3)
    clustered_df = spark.table(f"{warehouse.prefix}snapshots.customers_clustered")
    assert to_multiset(clustered_df.collect()) == to_multiset(
        Book(spark, awkward_book).versions().collect()
    )
    files_df = clustered_df.where(col("customer_id") == HOT_CUSTOMER_ID).select(
        input_file_name()
    )
    assert files_df.distinct().count() > 1


def make_overlapping_versions(spark, sentinels):
    """Build overlapping versions of one key from 30 start dates and 2,000 end dates.

    With ``sentinels``, a third of the versions start in year 1 and one ends in year 9999.
    """
    start = f"if({sentinels} AND id % 3 = 0, DATE'0001-01-02', DATE'2020-01-01' + int(id % 30))"
    end = f"if({sentinels} AND id = 0, DATE'9999-12-31', DATE'2020-03-01' + int(id div 30))"
    return spark.range(60_000).selectExpr(
        "1 AS k", "-id AS scd_id", f"{start} AS valid_from", f"{end} AS valid_to"
    )


@pytest.mark.parametrize("sentinels", [False, True])
def test_overlap_resolution_for_one_key_is_spread_across_partitions(
    spark, skewed, sentinels
):
    versions_df = make_overlapping_versions(spark, sentinels)
    ranges = build_day_ranges(versions_df, "k", "scd_id")
    assert (
        get_max_partition_share(compute_node_maxima(ranges, "k", col("scd_id")))
        < 1 / 10
    )

    timeline = Timeline.of(versions_df, "k", ["scd_id"])
    assert timeline.spans.groupBy(BUCKET).count().agg(F.max("count")).first()[0] <= 35
    facts_df = spark.range(2_000).selectExpr(
        "1 AS k", "id", "DATE'2020-02-29' + int(id) AS day"
    )
    actual = timeline.lookup(facts_df, "day").select("id", "version.scd_id").collect()
    assert to_multiset(actual) == to_multiset(
        (fact_id, -30 * fact_id - 29) for fact_id in range(2_000)
    )


def test_one_long_history_does_not_prevent_broadcast_join_for_other_keys(spark, capsys):
    day = "DATE'2020-01-01' + int(id)"
    versions_df = spark.range(300).selectExpr(
        "if(id < 200, 0, id) AS k",
        "id AS v",
        f"{day} AS valid_from",
        f"{day} + 1 AS valid_to",
    )
    facts_df = spark.range(300).selectExpr("id AS k", f"{day} AS day")
    plan = get_physical_plan(
        match_on_day(facts_df, versions_df, "k", "day", ["v"]), capsys
    )
    range_joins = re.findall(
        r"(?m)^\(\d+\) (\w+Join).*\n(?:.+\n)*?Join condition: .*_day", plan
    )
    assert sorted(range_joins) == ["BroadcastHashJoin", "SortMergeJoin"]


def test_ranking_applies_partial_limit_before_shuffle(spark, small_book, capsys):
    plan = get_physical_plan(
        reports.top_misattributed_customers(spark, small_book), capsys
    )
    assert "row_number(), 100, Partial" in plan


def test_as_of_filter_is_pushed_down_to_scan(spark, small_book, capsys):
    plan = get_physical_plan(serving.dimension_as_of(spark, small_book), capsys)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(valid_from,2024-06-30", plan)
