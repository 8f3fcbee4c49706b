"""Maintenance jobs for persistent tables: bucketing and catalog registration."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from tierline.functions.values import total
from tierline.functions.versions import is_open
from tierline.plans.book import SNAPSHOT, Book
from tierline.plans.facts import MERGED_FACT, fact_incremental_merge, open_merged_fact
from tierline.plans.serving import join_loans_to_versions
from tierline.plans.snapshots import snapshot_merge_run
from tierline.scratch import materialize
from tierline.session import (
    estimate_size_bytes,
    plan_text,
    get_shuffle_partitions,
    create_small_df,
)
from tierline.sources.delivered import iter_extracts_by_run, get_run_times
from tierline.sources.snapshot import SourceVersion, Snapshot
from tierline.sources.table import Table
from tierline.sources.warehouse import AUDIT, MARTS, SNAPSHOTS, Warehouse
from tierline.streaming.customers import (
    STREAMED_DIMENSION,
    open_streamed_dimension,
    stream_current_customers,
)

log = logging.getLogger(__name__)

_RUN_METRICS_SCHEMA = (
    "extracted_at timestamp_ntz, version_count bigint, open_count bigint, match_count bigint, "
    "matched_principal decimal(38,2)"
)
_JOIN_COST_SCHEMA = "stage string, files bigint, bytes bigint, plan string"
_MAINTAINED_TABLES = {
    "snapshot": (SNAPSHOT, SNAPSHOTS),
    "merged_fact": (MERGED_FACT, MARTS),
    "streamed_dimension": (STREAMED_DIMENSION, MARTS),
}


def cluster_live_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the persistent snapshot by customer, then merge all unprocessed extracts.

    Runs preserve the bucketing and do not shuffle stored versions, and reads filtered by customer
    skip unrelated row groups. ``audit.clustering`` records the loan join's plan and the history
    files it scans, before and after. The result, stored as ``audit.clustered_runs``, has each run's
    counts of versions, open versions and loan matches.
    """
    book = Book(spark, data_dir, warehouse)
    snapshot = book.running_snapshot()
    if not snapshot.buckets or buckets not in (None, snapshot.buckets.count):
        costs = [_measure_join_cost(book, "before")]
        snapshot.cluster(buckets or get_shuffle_partitions(spark))
        costs.append(_measure_join_cost(book, "after"))
        book.warehouse.publish(
            "clustering", create_small_df(spark, costs, _JOIN_COST_SCHEMA), AUDIT
        )

    metrics_table = book.warehouse.table("clustered_runs", AUDIT, _RUN_METRICS_SCHEMA)
    # Include the last committed run, in case the job stopped before recording its metrics.
    last_run_at = snapshot.table.head.progress.get("run_at", "")
    pending_runs = [
        ts for ts in get_run_times(book.extracts) if ts.isoformat() >= last_run_at
    ]
    for run_at, source in iter_extracts_by_run(book.extracts, pending_runs):
        snapshot.run(source, run_at, SourceVersion(run_at))
        _record_run(metrics_table, snapshot, book.loans())
    return metrics_table.read()


def warehouse_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the snapshot, merged fact and streamed dimension, and count their rows via SQL.

    Each table has a catalog entry that tracks its latest commit. The result has the row and
    customer counts queried through each entry ``before`` and ``after`` the update.
    """
    book = Book(spark, data_dir, warehouse)
    book.running_snapshot()
    open_merged_fact(book)
    open_streamed_dimension(book.warehouse)
    counts_before = _count_catalog_rows(book.warehouse, "before")
    for update in (
        snapshot_merge_run,
        fact_incremental_merge,
        stream_current_customers,
    ):
        update(spark, data_dir, book.warehouse)
    return counts_before.union(_count_catalog_rows(book.warehouse, "after"))


def _measure_join_cost(book: Book, stage: str) -> dict:
    versions = book.versions()
    file_count = len(versions.inputFiles())
    size = estimate_size_bytes(versions)
    log.info(
        "%s clustering, the match reads %d bytes of history in %d files",
        stage,
        size,
        file_count,
    )
    plan = plan_text(join_loans_to_versions(book.loans(), versions))
    return {"stage": stage, "files": file_count, "bytes": size, "plan": plan}


def _record_run(metrics_table: Table, snapshot: Snapshot, loans: DataFrame) -> None:
    progress = {"run_at": snapshot.table.head.progress["run_at"]}
    if metrics_table.head.progress == progress:
        return
    versions = snapshot.read()
    matches = join_loans_to_versions(loans, versions).select(
        "loan_id", "principal_amount"
    )
    union_df = versions.select(is_open().alias("open")).unionByName(
        matches, allowMissingColumns=True
    )
    metrics_df = union_df.agg(
        lit(progress["run_at"]).cast("timestamp_ntz").alias("extracted_at"),
        count("open").alias("version_count"),
        count_if("open").alias("open_count"),
        count_if(isnull("open")).alias("match_count"),
        total("principal_amount").alias("matched_principal"),
    )
    metrics_table.append(metrics_df, progress=progress)


def _count_catalog_rows(warehouse: Warehouse, stage: str) -> DataFrame:
    count_dfs = (
        warehouse.spark.sql(f"""
            SELECT '{table_label}' AS kept_table, '{stage}' AS stage,
                count(*) AS row_count, count(DISTINCT customer_id) AS customer_count
            FROM {warehouse.catalog_name(*table_ref)}""")
        for table_label, table_ref in _MAINTAINED_TABLES.items()
    )
    return materialize(reduce(DataFrame.union, count_dfs))
