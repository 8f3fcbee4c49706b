"""Snapshot jobs that build an SCD Type 2 history from successive states of the customer source."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierline.errors import report_check_failure
from tierline.functions.versions import is_open
from tierline.operators.versioning import SnapshotSpec
from tierline.plans.book import TIMESTAMP_SNAPSHOT_SPEC, SNAPSHOT, Book
from tierline.plans.source_changes import (
    delete_customers,
    stored_customers,
    update_tiers,
)
from tierline.plans.staging import NOT_SOFT_DELETED
from tierline.session import run_concurrently, create_small_df
from tierline.sources.delivered import (
    iter_extracts_by_run,
    get_latest_extract,
    get_run_times,
)
from tierline.sources.schemas import CUSTOMER_ATTRIBUTES
from tierline.sources.snapshot import SourceVersion, Snapshot
from tierline.sources.warehouse import Warehouse

_TIER_PERIOD_COLUMNS = ("customer_id", "risk_tier", "valid_from", "valid_to")


def apply_pending_extracts(
    snapshot: Snapshot, extracts: DataFrame, *, staged: bool = False
) -> DataFrame:
    """Commit one run per unprocessed extract, and return the snapshot's versions.

    With ``staged``, soft-deleted rows are filtered out, as in the staging layer. A late-arriving
    extract that predates the last run can no longer be merged and is reported as a check failure.
    """
    run_times = get_run_times(extracts)
    pending_runs = [run_at for run_at in run_times if not snapshot.has_run(run_at)]
    if missed_runs := [
        str(ts)
        for ts in run_times
        if snapshot.has_run(ts) and snapshot.lacks(SourceVersion(ts))
    ]:
        report_check_failure(
            f"the snapshot has run past the extracts of {missed_runs}", strict=False
        )
    for run_at, source in iter_extracts_by_run(extracts, pending_runs):
        snapshot.run(
            source.where(NOT_SOFT_DELETED) if staged else source,
            run_at,
            SourceVersion(run_at),
        )
    return snapshot.read()


def snapshot_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    table: str = SNAPSHOT,
    close_deleted: bool = True,
    staged: bool = False,
) -> DataFrame:
    """Build the customer history from the extracts, committing one run per extract.

    A later ``updated_at`` closes the open version and opens a new one. With ``close_deleted``, a
    hard-deleted customer is closed at the run time and may reappear; with ``staged``, soft deletes
    are treated as hard deletes. An interrupted job resumes at the next run.
    """
    book = Book(spark, data_dir, warehouse)
    snapshot = book.snapshot(
        table, replace(TIMESTAMP_SNAPSHOT_SPEC, close_deleted=close_deleted)
    )
    return apply_pending_extracts(snapshot, book.extracts, staged=staged)


def snapshot_merge_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    run_at: datetime | None = None,
) -> DataFrame:
    """Merge the current customer source into the persistent history in a single commit.

    Existing versions keep their surrogate keys. ``run_at`` defaults to the time of the extract
    the source derives from. A source that has changed since the last run is always merged, unless
    ``run_at`` precedes that run, which raises an error.
    """
    book = Book(spark, data_dir, warehouse)
    snapshot = book.running_snapshot(with_repeats=True)
    source_version = book.origin()
    if run_at := run_at or source_version.extracted_at:
        snapshot.run(book.customers(), run_at, source_version)
    elif source_version.revision:
        raise ValueError(
            "the source goes back to no extract, so give the time of the run"
        )
    return snapshot.read()


def snapshot_reset_baseline(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    run_at: datetime | None = None,
) -> DataFrame:
    """Replace the customer history with one open version per current customer.

    Facts that reference the old surrogate keys are orphaned; ``surrogate_key_remap`` counts them.
    """
    book = Book(spark, data_dir, warehouse)
    snapshot = book.snapshot()
    source_version = book.origin()
    snapshot.reset(
        book.customers(),
        run_at or source_version.extracted_at or datetime.min,
        source_version,
    )
    return snapshot.read()


def snapshot_keep_deleted(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build a history that ignores hard deletes, and flag the resulting stale versions.

    ``is_ghost`` marks versions that are still open although the customer is not in the source.
    """
    versions = snapshot_customers(
        spark, data_dir, warehouse, table="customers_never_closed", close_deleted=False
    )
    source_ids = (
        get_latest_extract(Book(spark, data_dir).extracts)
        .select("customer_id")
        .distinct()
    )
    return versions.join(
        source_ids.withColumn("present", lit(True)), "customer_id", "left"
    ).select(
        *_TIER_PERIOD_COLUMNS, (is_open() & col("present").isNull()).alias("is_ghost")
    )


def snapshot_check_strategy(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    check_columns: Sequence[str] = ("risk_tier",),
) -> DataFrame:
    """Build a history by comparing ``check_columns``, for a source with unreliable ``updated_at``.

    Versions start and end at run times, because the actual change times are unknown.
    """
    book = Book(spark, data_dir, warehouse)
    spec = SnapshotSpec(key="customer_id", check_columns=tuple(check_columns))
    snapshot = book.snapshot("_".join(["customers_by", *check_columns]), spec)
    return apply_pending_extracts(snapshot, book.extracts).select(
        "customer_id", *CUSTOMER_ATTRIBUTES, "valid_from", "valid_to"
    )


def snapshot_staged_source(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build a history from the staged source, so that soft deletes also close versions."""
    versions = snapshot_customers(
        spark, data_dir, warehouse, table="staged_customers", staged=True
    )
    return versions.select(*_TIER_PERIOD_COLUMNS)


def snapshot_run_ledger(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    submitters: int = 2,
) -> DataFrame:
    """Submit every run multiple times, and return the log of per-run change counts.

    Each run is submitted concurrently by independent ``submitters`` and then once more, simulating
    a scheduler retry. Runs must be idempotent: the log must match that of a single submission.
    """
    book = Book(spark, data_dir, warehouse)
    for run_at, source in iter_extracts_by_run(
        book.extracts, get_run_times(book.extracts)
    ):
        concurrent_runs = [
            partial(book.snapshot().run, source, run_at) for _ in range(submitters)
        ]
        run_concurrently(spark, *concurrent_runs)
        book.snapshot().run(source, run_at)

    events = ("new", "returned", "changed", "deleted")
    counts_ddl = ", ".join(
        f"{name} bigint" for name in (*events, "open_versions", "total_versions")
    )
    reports = [asdict(report) for report in book.snapshot().runs()]
    return create_small_df(
        spark, reports, f"run_at timestamp_ntz, {counts_ddl}"
    ).withColumnsRenamed(
        {"run_at": "extracted_at"} | {event: f"{event}_count" for event in events}
    )


def snapshot_change_lifecycle(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    baseline_at: datetime = datetime(2025, 12, 31),
) -> DataFrame:
    """Take three daily snapshots: a baseline, one after the tier changes, one after the deletes.

    Each run logs its open and closed version counts.
    """
    book = Book(spark, data_dir, warehouse)
    snapshot = book.snapshot()
    steps = (
        partial(stored_customers, book),
        partial(update_tiers, book, book.delivered("tier_updates")),
        partial(delete_customers, book, book.delivered("deletion_requests")),
    )
    for day_offset, update_source in enumerate(steps):
        if not snapshot.has_run(run_at := baseline_at + timedelta(days=day_offset)):
            update_source()
            snapshot.run(book.customers(), run_at, book.origin())
    return snapshot.read().select(*_TIER_PERIOD_COLUMNS)
