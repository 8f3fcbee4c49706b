"""Tests that incremental jobs produce the same result regardless of batching and arrival order."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest

from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    append_table_file,
    assert_matches_reference_sql,
    at,
    to_multiset,
    read_catalog_table,
    reopen_warehouse,
    stopping_before_commit,
    write_tables,
)
from tierline.plans.facts import fact_incremental_merge
from tierline.plans.snapshots import snapshot_merge_run
from tierline.sources.schemas import SOURCE_SCHEMAS
from tierline.sources.table import Table
from tierline.sources.warehouse import AUDIT
from tierline.streaming import customers, freshness, loans

CHANGE_LOGS = ("customer_changes", "loan_changes")
# Maps each streaming job to its output table.
STREAMS = {
    customers.stream_customer_history: "customers_streamed",
    customers.stream_current_customers: "customers_streamed",
    customers.stream_tier_moves: "tier_moves",
    loans.stream_loan_attribution: "attributed_loan_changes",
    loans.stream_misattribution_report: "report_streamed",
    freshness.stream_freshness_gaps: "freshness_gaps",
}
LAYERS = {
    customers.stream_customer_history: "snapshots",
    freshness.stream_freshness_gaps: AUDIT,
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_handles_out_of_order_events_duplicates_and_restart(
    spark, warehouse, tmp_path, job
):
    tables = generate_edge_case_tables(seed=2)
    source_dir = write_tables(
        tmp_path, **tables | {log: tables[log][:150] for log in CHANGE_LOGS}
    )
    for log in CHANGE_LOGS:
        append_table_file(source_dir, log, tables[log][140:-8])
    with stopping_before_commit(STREAMS[job], 2):
        job(spark, source_dir, warehouse, files_per_batch=1)

    for log in CHANGE_LOGS:
        append_table_file(
            source_dir, log, tables[log][-8:] + Random(0).sample(tables[log], 4)
        )
    assert_matches_reference_sql(
        job, job(spark, source_dir, warehouse, files_per_batch=1), source_dir
    )
    assert_matches_reference_sql(job, job(spark, source_dir, warehouse), source_dir)
    assert_matches_reference_sql(
        job,
        read_catalog_table(warehouse, f"{LAYERS.get(job, 'marts')}.{STREAMS[job]}"),
        source_dir,
    )


@contextmanager
def unreadable(warehouse, tables):
    """Temporarily corrupt the tables' Parquet data pages so that reading them fails."""
    root = Path(urlparse(warehouse.root).path)
    files = [file for table in tables for file in (root / table).rglob("*.parquet")]
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        footer_size = 8 + int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4].ljust(len(content) - footer_size, b"\0")
            + content[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").unlink()
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


@pytest.mark.parametrize(
    ("job", "past"),
    [
        (
            customers.stream_customer_history,
            ["streams/customer_history_log", "snapshots"],
        ),
        (customers.stream_tier_moves, ["streams/tier_moves_log"]),
    ],
)
def test_in_order_batch_does_not_scan_history(spark, warehouse, tmp_path, job, past):
    source_dir = write_tables(
        tmp_path, customer_changes=generate_edge_case_tables(seed=6)["customer_changes"]
    )
    job(spark, source_dir, warehouse)
    change = {"op": "U", "changed_at": at("2030-01-01"), "risk_tier": "Watchlist"}
    new_changes = [
        change | {"change_id": 90_000 + n, "customer_id": n}
        for n in (*range(1, 9), 999)
    ]
    append_table_file(source_dir, "customer_changes", new_changes)
    with unreadable(warehouse, past):
        result_df = job(spark, source_dir, reopen_warehouse(warehouse))
    assert_matches_reference_sql(job, result_df, source_dir)


@pytest.mark.parametrize("commit", [1, 2])
def test_open_versions_table_matches_history_after_restart(
    spark, warehouse, tmp_path, commit
):
    def make_changes(month, *ops):
        base_change = {"changed_at": at(f"2025-0{month}-01"), "city": f"city {month}"}
        return [
            base_change
            | {
                "change_id": 10 * month + customer_id,
                "customer_id": customer_id,
                "op": op,
            }
            for customer_id, op in enumerate(ops)
        ]

    job = customers.stream_customer_history
    source_dir = write_tables(
        tmp_path, customer_changes=make_changes(1, "I", "I", "I", "I")
    )
    append_table_file(source_dir, "customer_changes", make_changes(2, "U", "D", "D"))
    with stopping_before_commit("customer_history_open", commit):
        job(spark, source_dir, warehouse, files_per_batch=1)
    append_table_file(source_dir, "customer_changes", make_changes(3, "U", "I"))
    history_df = job(spark, source_dir, reopen_warehouse(warehouse), files_per_batch=1)
    assert_matches_reference_sql(job, history_df, source_dir)
    open_versions_df = read_catalog_table(warehouse, "streams.customer_history_open")
    assert to_multiset(open_versions_df.collect()) == to_multiset(
        history_df.where("valid_to IS NULL").collect()
    )


def test_corrections_do_not_add_ledger_rows(spark, warehouse, tmp_path):
    loan = {"op": "U", "loan_id": 1, "customer_id": 5, "changed_at": at("2025-01-01")}
    source_dir = write_tables(
        tmp_path, loan_changes=[loan | {"change_id": 1, "principal_amount": 1}]
    )
    for n in (2, 3):
        append_table_file(
            source_dir, "loan_changes", [loan | {"change_id": n, "principal_amount": n}]
        )
    loans.stream_misattribution_report(spark, source_dir, warehouse, files_per_batch=1)
    assert read_catalog_table(warehouse, "streams.report_ledger")[
        "amount", "facts"
    ].collect() == [(3, 1)]


@pytest.mark.parametrize(
    "job", [customers.stream_current_customers, customers.stream_tier_moves]
)
def test_replaying_committed_batch_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch, job
):
    changes = generate_edge_case_tables(seed=4)["customer_changes"]
    original_commit = Table.commit
    source_dir = write_tables(tmp_path, customer_changes=changes[:200])
    append_table_file(source_dir, "customer_changes", changes[200:])

    def commit_then_fail(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        if table.path.endswith(STREAMS[job]):
            raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Table, "commit", commit_then_fail)
        job(spark, source_dir, warehouse, files_per_batch=1)
    assert_matches_reference_sql(
        job, job(spark, source_dir, warehouse, files_per_batch=1), source_dir
    )


def test_reassigned_loan_is_counted_once_after_restart(spark, warehouse, tmp_path):
    job = loans.stream_misattribution_report
    change = {"op": "U", "changed_at": at("2025-01-01")}
    loan = change | {
        "loan_id": 1,
        "principal_amount": 70,
        "origination_date": date(2025, 2, 1),
    }
    source_dir = write_tables(
        tmp_path,
        customer_changes=[
            change | {"change_id": 1, "customer_id": 5, "risk_tier": "Premium"}
        ],
        loan_changes=[loan | {"change_id": 1, "customer_id": None}],
    )
    assert job(spark, source_dir, warehouse).collect() == [
        ("Deleted / Unresolved", 70, 0, -70, 1, 0)
    ]
    append_table_file(
        source_dir, "loan_changes", [loan | {"change_id": 2, "customer_id": 5}]
    )
    with stopping_before_commit("report_loans", 2):
        job(spark, source_dir, warehouse)
    assert job(spark, source_dir, warehouse).collect() == [("Premium", 70, 70, 0, 1, 1)]


def test_late_arriving_delete_removes_only_customer_version(spark, warehouse, tmp_path):
    change = {"customer_id": 1, "changed_at": at("2025-01-01"), "risk_tier": "Premium"}
    source_dir = write_tables(
        tmp_path, customer_changes=[change | {"change_id": 1, "op": "I"}]
    )
    assert customers.stream_customer_history(spark, source_dir, warehouse).count() == 1
    append_table_file(
        source_dir, "customer_changes", [change | {"change_id": 2, "op": "D"}]
    )
    assert customers.stream_customer_history(spark, source_dir, warehouse).count() == 0


def test_polling_stream_ingests_new_files(spark, warehouse, tmp_path):
    changes = generate_edge_case_tables(seed=5)["customer_changes"]
    job = freshness.stream_freshness_gaps
    source_dir = write_tables(tmp_path, customer_changes=changes[:100])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, source_dir, warehouse, every_seconds=0.2)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_table_file(source_dir, "customer_changes", changes[100:])
            while not (
                future.done() or warehouse.table(STREAMS[job], AUDIT).head.number == 2
            ):
                time.sleep(0.1)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_reference_sql(job, future.result(), source_dir)


def test_fact_merge_resumes_and_ingests_new_changes(spark, warehouse, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    sorted_changes = sorted(
        tables["loan_changes"], key=lambda change: change["_synced_at"]
    )
    source_dir = write_tables(
        tmp_path, **tables | {"loan_changes": sorted_changes[:200]}
    )
    job = fact_incremental_merge
    with stopping_before_commit("fct_loans_merged", 3):
        job(spark, source_dir, warehouse)
    assert_matches_reference_sql(job, job(spark, source_dir, warehouse), source_dir)

    append_table_file(source_dir, "loan_changes", sorted_changes[200:])
    assert_matches_reference_sql(job, job(spark, source_dir, warehouse), source_dir)


def test_fact_merge_ingests_late_arriving_file_for_earlier_period(
    spark, warehouse, tmp_path
):
    def make_change(loan_id, op, synced_at):
        timestamps = {"changed_at": at(synced_at), "_synced_at": at(synced_at)}
        return {"change_id": loan_id, "loan_id": loan_id, "op": op, **timestamps}

    october_insert = make_change(2, "I", "2025-10-01 00:01")
    september_delete = make_change(1, "D", "2025-09-30 23:59")
    source_dir = write_tables(
        tmp_path, raw_loans=[{"loan_id": 1}], loan_changes=[october_insert]
    )
    assert fact_incremental_merge(spark, source_dir, warehouse).count() == 2
    append_table_file(source_dir, "loan_changes", [september_delete])
    for _ in range(2):
        merged_df = fact_incremental_merge(
            spark, source_dir, reopen_warehouse(warehouse)
        )
        assert [loan.loan_id for loan in merged_df.collect()] == [2]
        assert warehouse.table("fct_loans_merged", "marts").head.number == 3
    assert_matches_reference_sql(
        fact_incremental_merge,
        read_catalog_table(warehouse, "marts.fct_loans_merged"),
        source_dir,
    )


def test_fact_merge_reflects_updated_customer_history(
    spark, small_book, warehouse, tmp_path
):
    initial_rows = to_multiset(
        fact_incremental_merge(spark, small_book, warehouse).collect()
    )
    snapshot_merge_run(spark, small_book, warehouse).write.parquet(
        str(tmp_path / "customer_versions.parquet")
    )
    for table in set(SOURCE_SCHEMAS) - {"customer_versions"}:
        (tmp_path / f"{table}.parquet").symlink_to(f"{small_book}/{table}.parquet")

    updated_df = fact_incremental_merge(spark, small_book, warehouse)
    assert to_multiset(updated_df.collect()) != initial_rows
    assert_matches_reference_sql(fact_incremental_merge, updated_df, tmp_path)
