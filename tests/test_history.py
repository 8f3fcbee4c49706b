"""Tests for repairing, backfilling and purging the stored SCD2 history."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_matches_reference_sql,
    at,
    to_multiset,
    read_catalog_table,
    reopen_warehouse,
    run_sql,
    stopping_before_commit,
    write_tables,
)
from tierline.errors import CheckFailed
from tierline.plans import erasure, history, marts, quality, serving
from tierline.plans.book import SNAPSHOT, Book
from tierline.sources.warehouse import AUDIT, Warehouse
from tierline.statements import load_statement


def collect_scd_ids(versions_df):
    return [version.scd_id for version in versions_df.collect()]


def test_repair_produces_valid_history_and_audits_dropped_versions(
    spark, awkward_book, warehouse
):
    with pytest.raises(CheckFailed, match="faults"):
        quality.history_integrity(spark, awkward_book, warehouse, strict=True)
    with stopping_before_commit(SNAPSHOT, 2):
        history.history_repair(spark, awkward_book, warehouse)
    retained_ids = collect_scd_ids(
        history.history_repair(spark, awkward_book, warehouse)
    )
    assert quality.history_integrity(
        spark, awkward_book, warehouse, strict=True
    ).isEmpty()

    rerun_df = history.history_repair(spark, awkward_book, warehouse)
    assert sorted(collect_scd_ids(rerun_df.where("NOT was_trimmed"))) == sorted(
        retained_ids
    )
    dropped_ids = collect_scd_ids(warehouse.table("dropped_versions", AUDIT).read())
    assert sorted(retained_ids + dropped_ids) == sorted(
        set(collect_scd_ids(Book(spark, awkward_book).versions()))
    )


def test_backfill_splits_versions_and_audits_unmatched_updates(
    spark, warehouse, tmp_path
):
    start = at("2024-01-01")
    middle = at("2024-02-01")
    end = at("2024-03-01")
    version = {"scd_id": "v", "customer_id": 1, "valid_from": start, "valid_to": end}
    updates = [
        (1, middle, "overruled"),
        (1, middle, "Premium"),
        (1, end, "late"),
        (2, start, "x"),
    ]
    source_dir = write_tables(
        tmp_path,
        customer_versions=[version | {"risk_tier": "Standard"}],
        tier_updates=[
            {
                "update_id": update_id,
                "customer_id": customer_id,
                "updated_at": updated_at,
                "new_tier": tier,
            }
            for update_id, (customer_id, updated_at, tier) in enumerate(updates)
        ],
    )
    assert history.history_backfill(spark, source_dir, warehouse).orderBy(
        "valid_from"
    ).collect() == [
        ("v", 1, "Standard", start, middle, None),
        ("v", 1, "Premium", middle, end, 1),
    ]
    unmatched_df = warehouse.table("unplaced_tier_updates", AUDIT).read()
    assert sorted(update.update_id for update in unmatched_df.collect()) == [2, 3]

    as_of_counts = [
        serving.dimension_as_of(spark, source_dir, moment=ts).count()
        for ts in (start, end)
    ]
    assert as_of_counts == [1, 0]


def test_backfill_propagates_to_marts_and_is_idempotent(spark, awkward_book, warehouse):
    with stopping_before_commit(SNAPSHOT, 1):
        history.history_backfill(spark, awkward_book, warehouse)
    backfilled_df = history.history_backfill(
        spark, awkward_book, reopen_warehouse(warehouse)
    )
    mart_df = marts.dim_customers_history(
        spark, awkward_book, reopen_warehouse(warehouse)
    )
    columns = ["customer_id", "risk_tier", "valid_from", "valid_to"]
    assert to_multiset(mart_df.select(columns).collect()) == to_multiset(
        backfilled_df.select(columns).collect()
    )

    stored_rows = read_catalog_table(warehouse, f"snapshots.{SNAPSHOT}").collect()
    stored_starts = {version.scd_id: version.valid_from for version in stored_rows}
    source_starts = dict(
        Book(spark, awkward_book).versions()["scd_id", "valid_from"].collect()
    )
    assert (
        len(stored_starts) == len(stored_rows)
        and source_starts.items() < stored_starts.items()
    )
    history.history_backfill(spark, awkward_book, reopen_warehouse(warehouse))
    assert to_multiset(
        read_catalog_table(warehouse, f"snapshots.{SNAPSHOT}").collect()
    ) == to_multiset(stored_rows)


def test_history_listing_is_sorted(spark, awkward_book, either_size):
    sort_keys = [
        row[:2] for row in history.history_listing(spark, awkward_book).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_purge_removes_erased_rows_from_all_files(
    spark, awkward_book, warehouse, caplog
):
    caplog.set_level("INFO", "tierline")
    erasure.history_purge(spark, awkward_book, warehouse, strict=True)
    from_clause = f"customer_versions SEMI JOIN ({load_statement('erased_customers')}) USING (customer_id)"
    _, erased_rows = run_sql(awkward_book, f"SELECT customer_id FROM {from_clause}")
    files = Path(urlparse(warehouse.root).path).rglob("*.parquet")
    stored_keys = {
        (key,)
        for file in files
        for key in pq.read_table(file)["customer_id"].to_pylist()
    }
    assert erased_rows and stored_keys and stored_keys.isdisjoint(erased_rows)
    assert (
        f"purged {len(erased_rows)} rows of {len(set(erased_rows))} customers"
        in caplog.text
    )


def test_interrupted_purge_can_be_retried(spark, awkward_book, warehouse):
    with stopping_before_commit(SNAPSHOT, 2):
        erasure.history_purge(spark, awkward_book, warehouse)
    purged_df = erasure.history_purge(spark, awkward_book, warehouse, strict=True)
    assert_matches_reference_sql(erasure.history_purge, purged_df, awkward_book)


def test_purge_retried_by_new_run_commits_and_reports_stale_files(
    spark, awkward_book, warehouse
):
    with stopping_before_commit(SNAPSHOT, 2):
        erasure.history_purge(spark, awkward_book, warehouse)
    with pytest.raises(CheckFailed, match="erased rows may remain"):
        erasure.history_purge(
            spark, awkward_book, reopen_warehouse(warehouse), strict=True
        )
    purged_df = read_catalog_table(warehouse, f"snapshots.{SNAPSHOT}")
    assert_matches_reference_sql(erasure.history_purge, purged_df, awkward_book)


def test_erasure_removes_pii_from_all_files_and_retains_audit_record(
    spark, awkward_book, warehouse
):
    job = erasure.warehouse_erasure
    with stopping_before_commit("fct_loans_type2", 2):
        job(spark, awkward_book, warehouse)
    audit_df = job(spark, awkward_book, warehouse, strict=True)
    assert_matches_reference_sql(job, audit_df, awkward_book)
    erased_ids = {row.customer_id for row in audit_df.collect()}
    files = sorted(Path(urlparse(warehouse.root).path).rglob("*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    redacted_rows = [row for row in rows if row.get("customer_id") in erased_ids]
    assert redacted_rows and all(
        row.get(column) is None
        for row in redacted_rows
        for column in erasure.PII_COLUMNS
    )

    assert_matches_reference_sql(
        job,
        job(spark, awkward_book, reopen_warehouse(warehouse), strict=True),
        awkward_book,
    )
    assert sorted(Path(urlparse(warehouse.root).path).rglob("*.parquet")) == files
    report_job = marts.report_misattribution
    assert_matches_reference_sql(
        report_job, report_job(spark, awkward_book, warehouse), awkward_book
    )


def test_purge_fails_until_files_from_earlier_runs_are_deleted(
    spark, awkward_book, warehouse
):
    snapshot_table = Book(spark, awkward_book, warehouse).inherited_snapshot().table
    reopened_warehouse = Warehouse(spark, warehouse.root, prefix=warehouse.prefix)
    with pytest.raises(CheckFailed, match=snapshot_table.head.folders[0]):
        erasure.history_purge(spark, awkward_book, reopened_warehouse, strict=True)
    assert not snapshot_table.read().isEmpty()

    shutil.rmtree(urlparse(snapshot_table.location(*snapshot_table.head.folders)).path)
    cleaned_warehouse = Warehouse(spark, warehouse.root, prefix=warehouse.prefix)
    purged_df = erasure.history_purge(
        spark, awkward_book, cleaned_warehouse, strict=True
    )
    assert_matches_reference_sql(erasure.history_purge, purged_df, awkward_book)
