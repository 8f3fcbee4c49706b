"""Streaming jobs that incrementally update tables from the customer CDC stream."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from tierline.functions.values import fill_null
from tierline.functions.versions import is_open
from tierline.operators.change_log import (
    get_changes_to_replay,
    reopen_history,
    build_versions_from_log,
)
from tierline.operators.ordered import OrderedRows, previous
from tierline.operators.ranking import last_per_key
from tierline.operators.skew import filter_by_batch_keys
from tierline.plans.book import CUSTOMER_LOG, UNRESOLVED, Book
from tierline.scratch import materialize
from tierline.sources.delivered import read_stream
from tierline.sources.schemas import CUSTOMER_ATTRIBUTES, to_ddl
from tierline.sources.table import Table
from tierline.sources.warehouse import MARTS, SNAPSHOTS, STREAMS, Warehouse
from tierline.streaming.batches import (
    FILES_PER_BATCH,
    IS_NEW,
    MicroBatch,
    run_stream,
    update_totals,
)

STREAMED_DIMENSION = "customers_streamed"

_HISTORY_SCHEMA = (
    f"scd_id string, customer_id bigint, {to_ddl(CUSTOMER_ATTRIBUTES)}, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)
_CURRENT_SCHEMA = (
    f"customer_id bigint, {to_ddl(CUSTOMER_ATTRIBUTES)}, updated_at timestamp_ntz"
)
_TRANSITION_KEYS = ["move_date", "from_tier", "to_tier"]
_TRANSITION_COUNTS_SCHEMA = "move_date date, from_tier string, to_tier string, move_count bigint, customer_count bigint"


def stream_customer_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: float | None = None,
) -> DataFrame:
    """Maintain the SCD Type 2 customer history in ``snapshots.customers_streamed``.

    A late-arriving change can split or merge stored versions, so each batch replays a customer's
    changes from the earliest new one and replaces the versions that overlap that period.
    Open versions are also stored separately, so in-order changes never scan the history.
    """
    warehouse = Book(spark, data_dir, warehouse).warehouse
    log_table = warehouse.kept_table("customer_history_log", STREAMS)
    history_table = warehouse.kept_table(STREAMED_DIMENSION, SNAPSHOTS, _HISTORY_SCHEMA)
    open_table = warehouse.kept_table("customer_history_open", STREAMS, _HISTORY_SCHEMA)

    def update_history(batch: MicroBatch) -> DataFrame:
        changes = batch.read(log_table)
        stale_versions = None
        high_watermark = _get_high_watermark(history_table, changes.where(~col(IS_NEW)))
        if history_table.exists:
            open_versions = (
                (open_table if open_table.exists else history_table)
                .read()
                .where(is_open())
            )
            changes, stale_versions = reopen_history(
                history_table.read(),
                open_versions,
                changes,
                changes.where(IS_NEW),
                high_watermark,
                CUSTOMER_LOG,
            )
        versions = build_versions_from_log(
            changes, CUSTOMER_LOG, list(CUSTOMER_ATTRIBUTES)
        )
        if open_table.exists:
            versions = materialize(versions)
        max_event_time = (
            batch.rows.agg(F.max(CUSTOMER_LOG.time)).first()[0] or high_watermark
        )
        progress = batch.progress | {
            "until": max(max_event_time, high_watermark).isoformat()
        }
        history_table.upsert(
            versions, "scd_id", removed=stale_versions, progress=progress
        )
        return versions

    def process_batch(batch: MicroBatch) -> None:
        batch.append(log_table, batch.rows)
        affected_keys = batch.rows.select("customer_id").distinct()
        if batch.is_in(history_table):
            versions = filter_by_batch_keys(
                history_table.read(), affected_keys, "customer_id"
            )
        else:
            versions = update_history(batch)
        open_versions = (versions if open_table.exists else history_table.read()).where(
            is_open()
        )
        open_versions = open_versions.sortWithinPartitions("customer_id")
        open_table.upsert(
            open_versions, "customer_id", removed=affected_keys, progress=batch.progress
        )

    stream = read_stream(spark, data_dir, "customer_changes", files_per_batch).drop(
        "_synced_at"
    )
    run_stream(
        stream,
        warehouse,
        "customer_history",
        process_batch,
        [log_table, history_table, open_table],
        every_seconds,
    )
    return history_table.read()


def stream_current_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: float | None = None,
) -> DataFrame:
    """Maintain the latest state of each non-deleted customer in ``marts.customers_streamed``.

    A stateful aggregation tracks each customer's latest change, including deletes, so an older
    change that arrives late cannot overwrite newer data or restore a deleted customer. Each batch
    upserts and deletes only the customers it contains.
    """
    warehouse = Book(spark, data_dir, warehouse).warehouse
    dimension_table = open_streamed_dimension(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        changes = materialize(batch.rows)
        is_delete = CUSTOMER_LOG.is_delete()
        upserts = changes.where(~is_delete).withColumnRenamed(
            "changed_at", "updated_at"
        )
        upserts = upserts.select(dimension_table.schema.names)
        deletes = changes.where(is_delete)
        dimension_table.upsert(
            upserts, "customer_id", removed=deletes, progress=batch.progress
        )

    stream = read_stream(spark, data_dir, "customer_changes", files_per_batch)
    latest_changes = last_per_key(stream, ["customer_id"], CUSTOMER_LOG.order)
    run_stream(
        latest_changes,
        warehouse,
        "current_customers",
        process_batch,
        [dimension_table],
        every_seconds,
    )
    return dimension_table.read()


def open_streamed_dimension(warehouse: Warehouse) -> Table:
    """Return the target table of ``stream_current_customers``, empty until its first batch."""
    return warehouse.kept_table(STREAMED_DIMENSION, MARTS, _CURRENT_SCHEMA)


def stream_tier_moves(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: float | None = None,
) -> DataFrame:
    """Maintain transition and customer counts per day and tier pair in ``marts.tier_moves``.

    An in-order change is compared only with the customer's latest change. A late-arriving change
    is replayed from the log and corrects the affected days, with no limit on lateness.
    """
    warehouse = Book(spark, data_dir, warehouse).warehouse
    log_table = warehouse.kept_table("tier_moves_log", STREAMS)
    counts_table = warehouse.kept_table("tier_moves", MARTS, _TRANSITION_COUNTS_SCHEMA)
    latest_table = warehouse.kept_table("tier_moves_latest", STREAMS)

    def get_latest_changes(changes: DataFrame) -> DataFrame:
        latest_changes = last_per_key(
            changes.drop(IS_NEW), ["customer_id"], CUSTOMER_LOG.order
        )
        return latest_changes.sortWithinPartitions("customer_id")

    def process_batch(batch: MicroBatch) -> None:
        batch.append(log_table, batch.rows.sortWithinPartitions("customer_id"))
        changes = latest_candidates = log = batch.read(log_table)
        if latest_table.exists:
            incoming = batch.rows.withColumn(IS_NEW, lit(True))
            stored = get_latest_changes(
                filter_by_batch_keys(
                    latest_table.read_with_superseded(), incoming, "customer_id"
                )
            )
            stored = materialize(stored).withColumn(IS_NEW, lit(False))
            changes = get_changes_to_replay(log, incoming, stored, CUSTOMER_LOG)
            latest_candidates = incoming.unionByName(stored)
        if not batch.is_in(counts_table):
            update_totals(
                counts_table, batch, changes, _count_tier_transitions, _TRANSITION_KEYS
            )
        latest_table.upsert(
            get_latest_changes(latest_candidates),
            "customer_id",
            progress=batch.progress,
        )

    stream = read_stream(spark, data_dir, "customer_changes", files_per_batch)
    tier = when(~CUSTOMER_LOG.is_delete(), fill_null("risk_tier", UNRESOLVED))
    stream = stream.select("customer_id", *CUSTOMER_LOG.order, tier.alias("tier"))
    run_stream(
        stream,
        warehouse,
        "tier_moves",
        process_batch,
        [log_table, counts_table, latest_table],
        every_seconds,
    )
    return counts_table.read()


def _get_high_watermark(history_table: Table, processed_changes: DataFrame) -> datetime:
    """Return the event time of the latest change applied to the history table."""
    if high_watermark := history_table.head.progress.get("until"):
        return datetime.fromisoformat(high_watermark)
    return processed_changes.agg(F.max(CUSTOMER_LOG.time)).first()[0] or datetime.min


def _count_tier_transitions(changes: DataFrame) -> DataFrame:
    return (
        OrderedRows.of(changes, ["customer_id"], CUSTOMER_LOG.order)
        .scan(before=previous("tier"))
        .rows()
        .where(col("before.tier") != col("tier"))
        .select(col("changed_at").cast("date"), "before.tier", "tier", "customer_id")
        .toDF(*_TRANSITION_KEYS, "customer_id")
        .groupBy(*_TRANSITION_KEYS)
        .agg(
            count("*").alias("move_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
    )
