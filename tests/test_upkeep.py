"""Tests for snapshot clustering across runs, catalog access and change log reconciliation."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tests.awkward import RUNS, generate_edge_case_tables
from tests.helpers import (
    at,
    to_multiset,
    read_catalog_table,
    get_physical_plan,
    reopen_warehouse,
    run_sql,
    settings,
    stopping_before_commit,
    write_tables,
)
from tierline.errors import CheckFailed, CheckFailedWarning
from tierline.operators.versioning import SnapshotRun, SnapshotSpec
from tierline.plans.book import SNAPSHOT, Book
from tierline.plans.erasure import history_purge, warehouse_erasure
from tierline.plans.history import history_backfill, history_repair
from tierline.plans.log_audit import change_log_reconciliation
from tierline.plans.upkeep import cluster_live_snapshot
from tierline.session import plan_text
from tierline.sources.snapshot import SETTLED, Snapshot, compact
from tierline.sources.warehouse import ScratchWarehouse
from tierline.statements import load_statement


def run_reference_merge(work_dir):
    """Merge each extract in turn with the reference SQL; return per-run metrics and final versions."""
    tables = generate_edge_case_tables(seed=1)
    metrics = []
    extracts = tables["customer_extracts"]
    for run_number, run_at in enumerate(RUNS):
        tables["customer_extracts"] = [
            row for row in extracts if row["extracted_at"] == run_at
        ]
        input_dir = write_tables(work_dir / f"before{run_number}", **tables)
        columns, versions = run_sql(input_dir, load_statement("snapshot_merge_run"))
        tables["customer_versions"] = [
            dict(zip(columns, version)) for version in versions
        ]
        totals_sql = f"SELECT count(*), sum(principal_amount) FROM ({load_statement('asof_join_inner')})"
        _, (join_totals,) = run_sql(
            write_tables(work_dir / f"after{run_number}", **tables), totals_sql
        )
        metrics.append(
            (run_at, len(versions), sum(v[-1] is None for v in versions), *join_totals)
        )
    return metrics, versions


def test_clustering_matches_reference_after_interruption(
    spark, awkward_book, warehouse, tmp_path
):
    expected_metrics, expected_versions = run_reference_merge(tmp_path)
    with stopping_before_commit(SNAPSHOT, 4):
        cluster_live_snapshot(spark, awkward_book, warehouse)
    assert (
        read_catalog_table(warehouse, f"snapshots.{SNAPSHOT}").count()
        == expected_metrics[0][1]
    )

    metrics_df = cluster_live_snapshot(spark, awkward_book, reopen_warehouse(warehouse))
    assert to_multiset(metrics_df.collect()) == to_multiset(expected_metrics)
    assert to_multiset(
        read_catalog_table(warehouse, f"snapshots.{SNAPSHOT}").collect()
    ) == to_multiset(expected_versions)
    audit_df = read_catalog_table(warehouse, "audit.clustering").where(
        "bytes > 0 AND plan LIKE '%Join%'"
    )
    assert sorted(row.stage for row in audit_df.collect()) == ["after", "before"]


@pytest.mark.parametrize(
    "job", [history_repair, history_backfill, history_purge, warehouse_erasure]
)
def test_history_correction_preserves_clustering(spark, awkward_book, warehouse, job):
    unclustered, clustered = (
        Book(spark, awkward_book, w) for w in (ScratchWarehouse(spark), warehouse)
    )
    original_versions = to_multiset(unclustered.running_snapshot().read().collect())
    clustered.running_snapshot().cluster(3)
    for book in (unclustered, clustered):
        job(spark, awkward_book, book.warehouse)

    stored_versions = to_multiset(
        read_catalog_table(warehouse, f"snapshots.{SNAPSHOT}").collect()
    )
    assert (
        stored_versions
        == to_multiset(clustered.versions().collect())
        == to_multiset(unclustered.versions().collect())
    )
    assert stored_versions != original_versions
    # By default, Spark uses bucketed scans only for joins and aggregations.
    with settings(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    ):
        assert "1 out of 3" in plan_text(clustered.versions().where("customer_id = 7"))


def test_clustering_handles_empty_dataset(spark, empty_book):
    assert cluster_live_snapshot(spark, empty_book).isEmpty()


def test_runs_preserve_bucketing_and_avoid_shuffling_snapshot(
    spark, warehouse, monkeypatch, capsys
):
    snapshot = Snapshot(warehouse.table("numbers"), SnapshotSpec("id", "day"))
    plans, original_compare = [], SnapshotRun.compare

    def run_snapshot(day):
        source_df = spark.range(4_000).selectExpr(
            "id % 2000 AS id", f"DATE'2025-01-{day}' AS day"
        )
        snapshot.run(source_df, datetime(2025, 1, day))

    def capture_plan_and_compare(*args):
        plans.append(get_physical_plan(original_compare(*args), capsys))
        return original_compare(*args)

    monkeypatch.setattr(SnapshotRun, "compare", capture_plan_and_compare)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        run_snapshot(1)
        run_snapshot(2)
        snapshot.cluster(4)
        run_snapshot(3)
        run_snapshot(4)
        compact(snapshot.table)
    assert [len(re.findall(r"\) Exchange", plan)) for plan in plans[1:]] == [2, 1, 1]
    assert (
        snapshot.read().count() == 8_000
        and snapshot.read().where("id = 7").count() == 4
    )

    grouped_by_file = snapshot.table.read(SETTLED).groupBy(input_file_name())
    id_ranges = [
        row[1:] for row in grouped_by_file.agg(F.min("id"), F.max("id")).collect()
    ]
    assert (
        len(id_ranges) == 4
        and sum(min_id <= 7 <= max_id for min_id, max_id in id_ranges) == 1
    )


def test_reconciliation_classifies_log_and_extract_mismatches(spark, tmp_path):
    extract_fields = {
        "extracted_at": at("2025-03-10"),
        "_synced_at": at("2025-03-08"),
        "risk_tier": "Premium",
    }
    log_entries = [
        (1, "Premium", "2025-03-01", "2025-03-01"),
        (2, "Premium", "2025-03-01", "2025-03-11"),
        (3, "Premium", "2025-03-01", "2025-03-01"),
        (3, "Standard", "2025-03-09", "2025-03-09"),
        (4, "Premium", "2025-03-01", "2025-03-01"),
    ]
    changes = [
        {"change_id": n, "op": "U", "customer_id": customer_id, "risk_tier": tier}
        | {"changed_at": at(changed_at), "_synced_at": at(synced_at)}
        for n, (customer_id, tier, changed_at, synced_at) in enumerate(log_entries)
    ]
    extracts = [
        extract_fields | {"customer_id": customer_id} for customer_id in (1, 2, 3, 3)
    ]
    data_dir = write_tables(
        tmp_path, customer_changes=changes, customer_extracts=extracts
    )
    with pytest.warns(CheckFailedWarning, match="1 disagreements"):
        mismatches = (
            change_log_reconciliation(spark, data_dir).drop("extracted_at").collect()
        )
    assert sorted(mismatches) == [
        (2, "extract_only", "late_change"),
        (3, "differs", "stale_extract"),
        (4, "log_only", "unexplained"),
    ]
    with pytest.raises(CheckFailed):
        change_log_reconciliation(spark, data_dir, strict=True)
