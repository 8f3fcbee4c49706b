"""Tests that shards are the leaves of a k-d tree, balanced by size in bytes."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import to_multiset, create_df, settings
from tests.llm import corpus
from tierline.llm import jobs
from tierline.llm.sharding import assign_shards, write_shards
from tierline.session import plan_text

POINTS_SCHEMA = "doc_id bigint, text string, x double, y double"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def size(text):
    return len((text or "").encode()) + 1


def build_reference_tree(rows, num_leaves, extents):
    if num_leaves == 1:
        return [rows]
    widths = [
        (max(r[n] for r in rows) - min(r[n] for r in rows)) / extents[n - 2]
        for n in (2, 3)
    ]
    rows = sorted(rows, key=lambda row: row[2 + widths.index(max(widths))])
    remaining_bytes = sum(size(row[1]) for row in rows) * (num_leaves // 2) / num_leaves
    split_index = 0
    while size(rows[split_index][1]) / 2 < remaining_bytes:
        remaining_bytes = remaining_bytes - size(rows[split_index][1])
        split_index = split_index + 1
    left_leaves = build_reference_tree(rows[:split_index], num_leaves // 2, extents)
    return left_leaves + build_reference_tree(
        rows[split_index:], num_leaves - num_leaves // 2, extents
    )


def group_by_shard(rows):
    """Group rows by shard and assert that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(r.slot for r in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_shards_match_reference_kd_tree_leaves(spark, tmp_path):
    rng = Random(6)
    texts = [corpus.generate_text(rng.randint(2, 60), seed) for seed in range(400)]
    rows = [
        (n, text, rng.random(), 1000 * rng.random() ** 3)
        for n, text in enumerate(texts)
    ]
    extents = [max(r[n] for r in rows) - min(r[n] for r in rows) for n in (2, 3)]
    target_bytes = sum(map(size, texts)) // 5 + 1
    with settings(spark, NO_COALESCE_CONF):
        sharded = assign_shards(
            create_df(spark, POINTS_SCHEMA, rows), ["x", "y"], target_bytes=target_bytes
        )
        write_shards(sharded, str(tmp_path / "shards"))
    shards = group_by_shard(spark.read.parquet(str(tmp_path / "shards")).collect())
    actual = [{row.doc_id for row in shards[shard_id]} for shard_id in sorted(shards)]
    assert actual == [
        {row[0] for row in leaf} for leaf in build_reference_tree(rows, 5, extents)
    ]


def test_colocates_small_duplicate_groups_and_splits_large_ones(spark):
    large_group = [(n, "the same " * 9, 0.0, 0.0) for n in range(400)]
    duplicate_pairs = [
        (400 + n, corpus.generate_text(10, n // 2), float(n), 0.0) for n in range(800)
    ]
    rows = assign_shards(
        create_df(spark, POINTS_SCHEMA, large_group + duplicate_pairs),
        ["x", "y"],
        shards=4,
    ).collect()
    shard_sizes = [
        sum(size(row.text) for row in shard_rows)
        for shard_rows in group_by_shard(rows).values()
    ]
    assert len(shard_sizes) == 4 and max(shard_sizes) < 1.02 * min(shard_sizes)
    assert len({(row.text, row.shard) for row in rows if row.doc_id >= 400}) == 400


def test_splits_heavily_duplicated_rows_across_shards(spark, either_size):
    rows = [(None, "the same " * 9, 0.0, 0.0)] * 400
    rows += [(n, corpus.generate_text(10, n), float(n), 0.0) for n in range(800)]
    docs = corpus.with_conflicting_columns(
        create_df(spark, POINTS_SCHEMA, rows).repartition(5)
    )
    with settings(spark, NO_COALESCE_CONF):
        sharded = assign_shards(docs, ["x", "y"], shards=4)
        actual = sharded.withColumn("task", spark_partition_id()).collect()
    shard_sizes = [
        sum(size(row.text) for row in shard_rows)
        for shard_rows in group_by_shard(actual).values()
    ]
    assert len(shard_sizes) == 4 and max(shard_sizes) < 1.02 * min(shard_sizes)
    assert len({row.task for row in actual if row.doc_id is None}) == 4
    assert to_multiset(row[:4] for row in actual) == to_multiset(rows)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    corpus.assert_conflicting_columns_preserved(actual)


def test_texts_are_not_reshuffled_after_join(spark, small_book, as_if_huge):
    docs = jobs.read_table(spark, small_book, "documents")
    post_join_plan, _ = plan_text(assign_shards(docs, ["lang"], shards=1)).split(
        "Join", 1
    )
    assert "Window" in post_join_plan and "Exchange" not in post_join_plan


def test_assigns_slots_to_all_edge_case_rows(spark):
    rows = [(1, "a", 1.0, None)] * 3 + [
        (None, None, None, None),
        (2, "", float("nan"), 1.0),
    ]
    rows += [(3, "é" * 500_000, float("inf"), 2.0), (None, None, None, None)]
    docs = corpus.with_conflicting_columns(create_df(spark, POINTS_SCHEMA, rows))
    actual = assign_shards(
        docs.withColumn("slot", docs.text), ["x", "a.b"], shards=2
    ).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        row[:2] for row in rows
    )
    assert set(group_by_shard(actual)) <= {0, 1}
    corpus.assert_conflicting_columns_preserved(actual)
    assert assign_shards(docs.limit(0), ["x"], shards=2).isEmpty()
    with pytest.raises(ValueError, match="dimension"):
        assign_shards(docs, [])


def test_sharding_job_produces_eight_balanced_shards(spark, small_book):
    docs = jobs.read_table(spark, small_book, "documents")
    rows = jobs.sharding(spark, small_book).join(docs, "doc_id", "full").collect()
    shard_sizes = {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in group_by_shard(rows).items()
    }
    assert all(row.size == size(row.text) for row in rows) and set(shard_sizes) == set(
        range(8)
    )
    mean_shard_size = sum(shard_sizes.values()) / 8
    max_row_size = max(row.size for row in rows)
    assert all(
        abs(shard_size - mean_shard_size) <= max_row_size
        for shard_size in shard_sizes.values()
    )
