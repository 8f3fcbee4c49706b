"""Tests for atomic table commits, catalog registration and scratch storage."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.helpers import to_multiset, create_df
from tierline.errors import CommitConflict
from tierline.scratch import (
    MAX_INLINE_ROWS,
    materialize,
    materialize_if_nonempty,
    scratch_scope,
)
from tierline.session import run_concurrently
from tierline.sources import table as tables
from tierline.sources.table import PART_COLUMN, Table

KEY_VALUE_SCHEMA = "k bigint, v string"


@pytest.fixture
def reopen(spark, tmp_path):
    return partial(Table, spark, str(tmp_path / "table"))


def test_read_before_first_commit_requires_declared_schema(reopen):
    assert reopen(KEY_VALUE_SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        reopen().read()


def test_readers_have_snapshot_isolation(spark, reopen):
    reopen().replace(spark.range(3))
    original_df = reopen().read()
    reopen().replace(original_df.where("id > 1"))
    assert (original_df.count(), reopen().read().count()) == (3, 1)


def test_failed_write_leaves_table_unchanged(spark, reopen):
    reopen().replace(spark.range(3))
    failing_expr = when(col("id") < 9, col("id")).otherwise(raise_error("broken input"))
    with pytest.raises(Exception, match="broken input"):
        reopen().replace(spark.range(10).select(failing_expr.alias("id")))
    assert reopen().read().count() == 3


def test_exactly_one_concurrent_commit_succeeds(spark, reopen):
    def try_replace(table, size):
        try:
            table.replace(spark.range(size))
        except CommitConflict:
            return 0
        return size

    sizes = run_concurrently(
        spark, *(partial(try_replace, reopen(), size) for size in range(1, 7))
    )
    assert [size for size in sizes if size] == [reopen().read().count()]


def test_appends_are_compacted_without_losing_rows(spark, reopen, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_EVERY", 3)
    for key in range(10):
        reopen().append(create_df(spark, KEY_VALUE_SCHEMA, [(key, "x")]))
    assert sorted(row.k for row in reopen().read().collect()) == list(range(10))
    assert len(reopen().head.folders) == 2


def test_upserts_replace_all_rows_of_a_key_before_and_after_compaction(
    spark, reopen, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_EVERY", 3)
    batches = [
        ([(1, "a"), (1, "b"), (2, "a"), (3, "a")], []),
        ([(1, "c"), (4, "a")], [2]),
        ([(2, "back"), (2, "twice")], [2, 4]),
        ([(1, "d")], [3]),
        ([], [1]),
    ]
    expected = []
    for rows, deleted_keys in batches:
        deletes_df = create_df(spark, "k bigint", [(key,) for key in deleted_keys])
        reopen().upsert(
            create_df(spark, KEY_VALUE_SCHEMA, rows), "k", removed=deletes_df
        )
        affected_keys = {key for key, _ in rows}.union(deleted_keys)
        expected = [row for row in expected if row[0] not in affected_keys] + rows
        assert to_multiset(reopen().read().collect()) == to_multiset(expected)
    assert len(reopen().head.patches) == 1


def test_run_removes_only_its_own_stale_folders(spark, reopen):
    previous_writer = reopen()
    previous_writer.replace(spark.range(1))
    table = reopen()
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    table.remove_own_stale_folders()
    assert table.stale_folders() == [table.location(*previous_writer.head.folders)]
    assert table.read().count() == 3


def test_superseded_partition_is_stale_while_sibling_is_referenced(spark, reopen):
    table = reopen()
    table.replace(
        create_df(
            spark, f"k bigint, {PART_COLUMN} string", [(1, "kept"), (2, "superseded")]
        )
    )
    retained_folder, superseded_folder = table.head.folders
    assert to_multiset(table.read("superseded").collect()) == to_multiset([(2,)])
    table.commit([retained_folder], table.schema)
    assert table.stale_folders() == [table.location(superseded_folder)]


def test_publish_uses_specified_or_default_layer(spark, warehouse):
    warehouse.publish("numbers", spark.range(1), "marts")
    warehouse.publish("numbers", spark.range(2), "marts")
    warehouse.publish("numbers", spark.range(3))
    assert spark.table(f"{warehouse.prefix}marts.numbers").count() == 2
    assert spark.table(f"{warehouse.prefix}analytics.numbers").count() == 3


def test_publish_does_not_drop_managed_table_with_same_name(spark, warehouse):
    table_name = warehouse.catalog_name("theirs", "marts")
    spark.range(5).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.publish("theirs", spark.range(1), "marts")
    assert spark.table(table_name).count() == 5


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists()
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert scratch_file.is_relative_to(checkpoint_dir)
    assert checkpoint_dir.exists() and not scratch_file.exists()


def test_materialization_preserves_row_count_inline_and_on_disk(spark):
    assert materialize_if_nonempty(spark.range(0)) is None
    for count, is_written in [(MAX_INLINE_ROWS, False), (MAX_INLINE_ROWS + 2, True)]:
        materialized_df = materialize_if_nonempty(spark.range(count))
        assert (materialized_df.count(), bool(materialized_df.inputFiles())) == (
            count,
            is_written,
        )
