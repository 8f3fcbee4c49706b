"""Tests that partitioned writes avoid buffering their input and restore the session config."""

import time
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.helpers import to_multiset, settings
from tierline.partitioned import MAX_OPEN_FILES, OPEN_FILES_CONF, write_partitioned
from tierline.scratch import materialize, new_scratch_path, scratch_scope
from tierline.session import run_concurrently
from tierline.sources.table import PART_COLUMN, Table

NUM_ROWS = 100_000


def make_interleaved_rows(spark, num_rows, cardinality):
    """Return a single-task DataFrame with partition column values assigned round-robin."""
    return spark.range(0, num_rows, numPartitions=1).selectExpr(
        "id", f"id % {cardinality} AS {PART_COLUMN}"
    )


def require_files_before_input_ends(df, directory, pattern, min_files):
    """Wrap `df` so its task fails unless `min_files` matching files appear before input ends."""

    def yield_then_wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while len(list(directory.rglob(pattern))) < min_files:
            if time.monotonic() > deadline:
                raise TimeoutError(f"fewer than {min_files} files have been begun")
            time.sleep(0.1)

    return df.mapInArrow(yield_then_wait_for_files, df.schema)


def test_table_partition_writes_start_before_input_ends(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(
        require_files_before_input_ends(
            make_interleaved_rows(spark, NUM_ROWS, 2), tmp_path, "*.parquet", 2
        )
    )
    for partition in (0, 1):
        assert sorted(row.id for row in table.read(str(partition)).collect()) == [
            *range(partition, NUM_ROWS, 2)
        ]


def test_scratch_partition_writes_start_before_input_ends(spark):
    with scratch_scope(spark):
        scratch_dir = Path(urlparse(new_scratch_path(spark)).path).parent
        df = require_files_before_input_ends(
            make_interleaved_rows(spark, NUM_ROWS, 3), scratch_dir, "*.parquet", 3
        )
        assert materialize(df, PART_COLUMN).count() == NUM_ROWS


def test_write_preserves_rows_when_partitions_exceed_max_open_files(spark, tmp_path):
    df = make_interleaved_rows(spark, 500, 3 * MAX_OPEN_FILES)
    output_dir = str(tmp_path / "rows")
    write_partitioned(df, output_dir, PART_COLUMN)
    assert to_multiset(spark.read.parquet(output_dir).collect()) == to_multiset(
        df.collect()
    )


def test_write_succeeds_when_concurrent_write_finishes_first(spark, tmp_path):
    slow_dir, quick_dir = (str(tmp_path / name) for name in ("slow", "quick"))
    df = make_interleaved_rows(spark, 500, 2)

    def signal_start(batches):
        (tmp_path / "slow_has_begun").touch()
        yield from batches

    def write_slowly():
        blocking_df = require_files_before_input_ends(
            df.mapInArrow(signal_start, df.schema), tmp_path, "quick_is_done", 1
        )
        write_partitioned(blocking_df.repartition(2, "id"), slow_dir, PART_COLUMN)

    def write_quickly():
        write_partitioned(
            require_files_before_input_ends(df, tmp_path, "slow_has_begun", 1),
            quick_dir,
            PART_COLUMN,
        )
        (tmp_path / "quick_is_done").touch()

    run_concurrently(spark, write_quickly, write_slowly)
    assert to_multiset(spark.read.parquet(slow_dir).collect()) == to_multiset(
        df.collect()
    )
    assert spark.conf.get(OPEN_FILES_CONF, None) is None


def test_session_config_is_preserved_even_if_write_fails(spark, tmp_path):
    df = make_interleaved_rows(spark, 10, 2)
    failing_expr = when(col("id") < 9, col("id")).otherwise(raise_error("broken input"))
    with pytest.raises(Exception, match="broken input"):
        write_partitioned(
            df.withColumn("id", failing_expr), str(tmp_path / "failed"), PART_COLUMN
        )
    assert spark.conf.get(OPEN_FILES_CONF, None) is None

    with settings(spark, {OPEN_FILES_CONF: "0"}):
        write_partitioned(df, str(tmp_path / "chosen"), PART_COLUMN)
        assert spark.conf.get(OPEN_FILES_CONF, None) == "0"
