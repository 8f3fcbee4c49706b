"""Tests for snapshot versioning rules, failure recovery and idempotency."""

from datetime import date, datetime, timedelta
from hashlib import md5

import pytest

from tests.awkward import RUNS
from tests.helpers import (
    append_table_file,
    assert_matches_reference_sql,
    at,
    to_multiset,
    read_catalog_table,
    create_df,
    reopen_warehouse,
    stopping_before_commit,
    write_tables,
)
from tierline.errors import CheckFailed, CheckFailedWarning
from tierline.operators.versioning import SnapshotSpec
from tierline.plans import snapshots
from tierline.plans.book import SNAPSHOT, TIERS, Book
from tierline.plans.source_changes import apply_hard_deletes, apply_tier_changes
from tierline.sources.delivered import LONG_BACKLOG_RUNS
from tierline.sources.snapshot import Snapshot, compact

EMPLOYEES_SCHEMA = "badge string, grade string, edited timestamp_ntz"
TIMESTAMP_SPEC = SnapshotSpec(key="badge", updated_at="edited")
CHECK_COLUMNS_SPEC = SnapshotSpec(key="badge", check_columns=("grade",))
IGNORE_DELETES_SPEC = SnapshotSpec(
    key="badge", updated_at="edited", close_deleted=False
)


def day(offset):
    return None if offset is None else datetime(2025, 1, 1) + timedelta(days=offset)


# One employee's (grade, timestamp) for runs on days 10, 20 and 30, and the expected versions.
CASES = {
    "later_stamp": (
        TIMESTAMP_SPEC,
        [("a", 1), ("b", 15)],
        [("a", 1, 15), ("b", 15, None)],
    ),
    "same_or_earlier_stamp": (
        TIMESTAMP_SPEC,
        [("a", 5), ("b", 5), ("c", 2)],
        [("a", 5, None)],
    ),
    "missing_stamp": (
        TIMESTAMP_SPEC,
        [("a", None), ("b", 5), ("c", None)],
        [("b", 5, None)],
    ),
    "deleted_and_back": (
        TIMESTAMP_SPEC,
        [("a", 1), None, ("b", 2)],
        [("a", 1, 20), ("b", 20, None)],
    ),
    "deleted_but_kept": (IGNORE_DELETES_SPEC, [("a", 1), None], [("a", 1, None)]),
    "compared": (
        CHECK_COLUMNS_SPEC,
        [(None, 1), (None, 2), ("a", 2)],
        [(None, 10, 30), ("a", 30, None)],
    ),
}


@pytest.fixture
def employees(warehouse):
    return Snapshot(warehouse.table("employees"), TIMESTAMP_SPEC)


@pytest.mark.parametrize("case", CASES)
def test_builds_expected_versions_for_one_key(spark, warehouse, case):
    spec, states, expected = CASES[case]
    snapshot = Snapshot(warehouse.table("employees"), spec)
    for run_number, state in enumerate(states, 1):
        rows = [("e1", state[0], day(state[1]))] if state else []
        snapshot.run(create_df(spark, EMPLOYEES_SCHEMA, 2 * rows), day(10 * run_number))
    versions = snapshot.read().select("grade", "valid_from", "valid_to").collect()
    assert to_multiset(versions) == to_multiset(
        (grade, day(start), day(end)) for grade, start, end in expected
    )


def test_surrogate_key_is_stable_in_dst_gap(spark, employees):
    employees.run(
        create_df(spark, EMPLOYEES_SCHEMA, [("e1", "a", at("2025-03-09 02:30:00.25"))]),
        day(90),
    )
    assert (
        employees.read().first().scd_id
        == md5(b"e1|2025-03-09 02:30:00.250000").hexdigest()
    )


def test_run_reports_null_timestamps_and_is_idempotent(spark, employees):
    source_df = create_df(
        spark, EMPLOYEES_SCHEMA, [("e1", "a", day(1)), ("e2", "a", None)]
    )
    report = employees.run(source_df, day(10))
    assert (report.new, report.unstamped) == (1, 1)
    assert employees.run(source_df.limit(0), day(10)) is None
    assert employees.run(source_df.limit(0), day(9)) is None
    assert employees.runs() == [report]


def test_run_fails_on_null_source_key(spark, employees):
    with pytest.raises(CheckFailed, match="without badge"):
        employees.run(
            create_df(spark, EMPLOYEES_SCHEMA, [(None, "a", day(1))]), day(10)
        )
    assert not employees.table.exists


def test_snapshot_supports_source_schema_evolution(spark, employees):
    employees.run(create_df(spark, EMPLOYEES_SCHEMA, [("e1", "a", day(1))]), day(10))
    evolved_schema = "badge string, `cost centre` int, edited date"
    employees.run(
        create_df(spark, evolved_schema, [("e1", 7, date(2025, 1, 16))]), day(20)
    )
    versions = employees.read().select("grade", "cost centre", "valid_from").collect()
    assert to_multiset(versions) == to_multiset(
        [("a", None, day(1)), (None, 7, day(15))]
    )


def test_compaction_preserves_versions_and_allows_later_runs(spark, employees):
    def run_snapshot(offset):
        return employees.run(
            create_df(spark, EMPLOYEES_SCHEMA, [("e1", "a", day(offset))]), day(offset)
        )

    reports = [run_snapshot(offset) for offset in (1, 2, 3)]
    original_versions = to_multiset(employees.read().collect())
    compact(employees.table)
    assert len(employees.table.head.folders) == 2
    assert to_multiset(employees.read().collect()) == original_versions
    assert employees.runs() == reports
    assert run_snapshot(4).total_versions == employees.read().count() == 4


def test_existing_snapshot_rejects_different_key(spark, employees):
    source_df = create_df(spark, EMPLOYEES_SCHEMA, [("e1", "a", day(1))])
    employees.run(source_df, day(10))
    with pytest.raises(ValueError, match="versioned by badge"):
        Snapshot(employees.table, SnapshotSpec("grade", "edited")).run(
            source_df, day(20)
        )


def test_spec_requires_exactly_one_strategy():
    with pytest.raises(ValueError):
        SnapshotSpec("badge")
    with pytest.raises(ValueError):
        SnapshotSpec("badge", "edited", ("grade",))


@pytest.fixture
def fifty(tmp_path):
    """Write a dataset of fifty customers with five tier changes and two deletes pending."""
    extract_fields = {
        "extracted_at": day(9),
        "_synced_at": day(9),
        "updated_at": day(1),
    }
    update_fields = {"new_tier": "Premium", "updated_at": day(50)}
    return write_tables(
        tmp_path,
        customer_extracts=[
            {"customer_id": n, "risk_tier": TIERS[n % 3], **extract_fields}
            for n in range(1, 51)
        ],
        tier_updates=[
            {"update_id": n, "customer_id": 3 * n, **update_fields} for n in range(1, 6)
        ],
        deletion_requests=[{"request_id": n, "customer_id": n} for n in (40, 41)],
    )


def test_lifecycle_version_counts_reflect_updates_and_deletes(spark, warehouse, fifty):
    snapshots.snapshot_change_lifecycle(spark, fifty, warehouse)
    runs = Book(spark, fifty, warehouse).snapshot().runs()
    assert [(r.total_versions, r.open_versions) for r in runs] == [
        (50, 50),
        (55, 50),
        (55, 48),
    ]


def test_separate_runs_merge_each_source_change_once(spark, warehouse, fifty):
    version_counts = []
    for apply_change in (None, apply_tier_changes, apply_hard_deletes, None):
        if apply_change:
            apply_change(spark, fifty, reopen_warehouse(warehouse))
        snapshots.snapshot_merge_run(spark, fifty, reopen_warehouse(warehouse))
        versions_df = read_catalog_table(warehouse, f"snapshots.{SNAPSHOT}")
        version_counts.append(
            (versions_df.count(), versions_df.where("valid_to IS NULL").count())
        )
    assert version_counts == [(50, 50), (55, 50), (55, 48), (55, 48)]
    assert len(Book(spark, fifty, warehouse).snapshot().runs()) == 3


def test_new_extract_supersedes_modified_source(spark, warehouse, fifty):
    apply_tier_changes(spark, fifty, warehouse)
    snapshots.snapshot_merge_run(spark, fifty, reopen_warehouse(warehouse))
    updated_row = {"customer_id": 1, "risk_tier": "High-Risk", "updated_at": day(55)}
    append_table_file(
        fifty, "customer_extracts", [updated_row | {"extracted_at": day(60)}]
    )
    versions_df = snapshots.snapshot_merge_run(
        spark, fifty, reopen_warehouse(warehouse)
    )
    assert versions_df.where("valid_to IS NULL").select(*updated_row).collect() == [
        tuple(updated_row.values())
    ]


def test_skipped_source_changes_raise_or_warn(spark, warehouse, fifty):
    snapshots.snapshot_merge_run(spark, fifty, warehouse, run_at=day(90))
    apply_tier_changes(spark, fifty, warehouse)
    with pytest.raises(CheckFailed, match="source has changed"):
        snapshots.snapshot_merge_run(spark, fifty, warehouse)
    append_table_file(
        fifty, "customer_extracts", [{"customer_id": 1, "extracted_at": day(60)}]
    )
    with pytest.warns(CheckFailedWarning, match="run past"):
        snapshots.snapshot_customers(spark, fifty, warehouse)


def test_new_versions_do_not_overlap_inherited_versions(spark, employees):
    schema = f"scd_id string, {EMPLOYEES_SCHEMA}, valid_from timestamp_ntz, valid_to timestamp_ntz"
    inherited = [
        ("v1", "e1", "a", None, day(1), day(300)),
        ("v2", "e1", "a", None, day(2), None),
    ]
    employees.adopt(create_df(spark, schema, inherited))
    for run_day, rows in enumerate(
        [[("e1", "a", day(2))], [("e1", "b", day(150))]], 400
    ):
        employees.run(create_df(spark, EMPLOYEES_SCHEMA, rows), day(run_day))
    assert employees.read().where("grade = 'b'").first().valid_from == day(300)


def test_interrupted_job_resumes_after_last_committed_run(
    spark, awkward_book, warehouse
):
    job = snapshots.snapshot_customers
    with stopping_before_commit(SNAPSHOT, 3):
        job(spark, awkward_book, warehouse)
    assert_matches_reference_sql(job, job(spark, awkward_book, warehouse), awkward_book)
    assert [
        run.run_at for run in Book(spark, awkward_book, warehouse).snapshot().runs()
    ] == RUNS


def test_interrupted_merge_leaves_inherited_history_unchanged(
    spark, awkward_book, warehouse
):
    job = snapshots.snapshot_merge_run
    book = Book(spark, awkward_book, warehouse)
    with stopping_before_commit(SNAPSHOT, 2):
        job(spark, awkward_book, warehouse)
    assert to_multiset(book.versions().collect()) == to_multiset(
        book.delivered("customer_versions").collect()
    )

    assert_matches_reference_sql(job, job(spark, awkward_book, warehouse), awkward_book)
    assert_matches_reference_sql(
        job, job(spark, awkward_book, warehouse, run_at=day(400)), awkward_book
    )
    assert book.snapshot().runs()[-1].total_versions == book.versions().count()


def test_reset_discards_existing_history(spark, awkward_book, warehouse):
    Book(spark, awkward_book, warehouse).inherited_snapshot()
    job = snapshots.snapshot_reset_baseline
    assert_matches_reference_sql(job, job(spark, awkward_book, warehouse), awkward_book)


def test_processes_long_backlog_with_multiple_runs_per_day(spark, tmp_path):
    extracts = [
        {
            "customer_id": customer_id,
            "extracted_at": day(run / 2),
            "updated_at": day(run // customer_id),
        }
        for run in range(LONG_BACKLOG_RUNS + 1)
        for customer_id in range(2, 6)
        if (run + customer_id) % 5
    ]
    data_dir = write_tables(tmp_path, customer_extracts=extracts)
    job = snapshots.snapshot_customers
    assert_matches_reference_sql(job, job(spark, data_dir), data_dir)
