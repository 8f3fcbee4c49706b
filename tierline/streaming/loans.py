"""Streaming jobs that update loan attribution and the misattribution report from CDC streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from tierline.functions.values import fill_null, total
from tierline.operators.attribution import pivot_by_scd_type
from tierline.operators.change_log import get_newer_changes
from tierline.operators.ranking import last_per_key
from tierline.operators.skew import (
    find_hot_join_keys,
    prefilter_for_join,
    filter_by_batch_keys,
)
from tierline.operators.timeline import Timeline
from tierline.plans.book import CUSTOMER_LOG, LOAN_LOG, Book
from tierline.plans.facts import enrich_loans
from tierline.plans.marts import REPORT_COLUMNS
from tierline.scratch import materialize
from tierline.sources.delivered import read_stream
from tierline.sources.schemas import SOURCE_SCHEMAS, LOAN_ATTRIBUTES, to_ddl
from tierline.sources.warehouse import MARTS, STREAMS, Warehouse
from tierline.streaming.batches import (
    FILES_PER_BATCH,
    IS_NEW,
    MicroBatch,
    run_stream,
    update_totals,
)

_ENRICHED_CHANGES_SCHEMA = (
    f"change_id bigint, loan_id bigint, {to_ddl(LOAN_ATTRIBUTES)}, "
    "customer_snapshot_key string, risk_tier_at_origination string"
)
_LOAN_STATE_SCHEMA = {
    name: data_type
    for name, data_type in SOURCE_SCHEMAS["loan_changes"].items()
    if name not in ("loan_type", "status", "_synced_at")
}
# ``account`` is a non-null key derived from ``customer_id``, so loans without a customer are kept.
_LEDGER_SCHEMA = (
    "account string, customer_id bigint, day date, amount decimal(38,2), facts bigint, "
    "changed_at timestamp_ntz, change_id bigint, tier string"
)
_REPORT_SCHEMA = (
    "risk_tier string, total_principal_type1 decimal(38,2), total_principal_type2 decimal(38,2), "
    "misattribution_amount decimal(38,2), loan_count_type1 bigint, loan_count_type2 bigint"
)


def stream_loan_attribution(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: float | None = None,
) -> DataFrame:
    """Append loan changes to ``marts.attributed_loan_changes`` with customer version key and tier.

    Deletes are skipped and redelivered changes are deduplicated. The customer history is read
    once, when the job starts.
    """
    book = Book(spark, data_dir, warehouse)
    timeline = book.timeline("scd_id").stored()
    target_table = book.warehouse.kept_table(
        "attributed_loan_changes", MARTS, _ENRICHED_CHANGES_SCHEMA
    )

    def process_batch(batch: MicroBatch) -> None:
        changes = batch.rows.distinct()
        if target_table.exists:
            # Change IDs increase, so this range filter lets Parquet skip most of the target table.
            min_id, max_id = batch.rows.agg(
                F.min("change_id"), F.max("change_id")
            ).first()
            rows_in_range = target_table.read().where(
                col("change_id").between(min_id, max_id)
            )
            existing_ids = prefilter_for_join(
                rows_in_range.select("change_id"), batch.rows, "change_id"
            )
            changes = changes.join(existing_ids, "change_id", "left_anti")
        hot_keys = find_hot_join_keys(batch.rows, timeline.spans, ["customer_id"])
        enriched_changes = enrich_loans(
            changes, timeline.for_batch(batch.rows), hot_keys
        )
        target_table.append(enriched_changes, progress=batch.progress)

    stream = (
        read_stream(spark, data_dir, "loan_changes", files_per_batch)
        .where(~LOAN_LOG.is_delete())
        .select("change_id", "loan_id", *LOAN_ATTRIBUTES)
    )
    run_stream(
        stream,
        book.warehouse,
        "loan_attribution",
        process_batch,
        [target_table],
        every_seconds,
    )
    return target_table.read()


def stream_misattribution_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: float | None = None,
) -> DataFrame:
    """Maintain ``marts.report_streamed`` from the loan and customer CDC streams.

    A ledger table stores the net principal and latest tier per customer and day. Each batch
    re-attributes the rows of the affected customers and applies the delta to the report.
    A customer change therefore processes one row per day, regardless of the number of loans.
    """
    warehouse = Book(spark, data_dir, warehouse).warehouse
    report_table = warehouse.kept_table("report_streamed", MARTS, _REPORT_SCHEMA)
    ledger_table = warehouse.kept_table("report_ledger", STREAMS, _LEDGER_SCHEMA)
    loans_table = warehouse.kept_table(
        "report_loans", STREAMS, to_ddl(_LOAN_STATE_SCHEMA)
    )

    def process_batch(batch: MicroBatch) -> None:
        """Apply a batch, committing downstream tables first so it is safe to retry if interrupted."""
        is_loan_change = col("loan_id").isNotNull()
        incoming_changes = batch.rows.where(is_loan_change).select(*_LOAN_STATE_SCHEMA)
        stored_loans = filter_by_batch_keys(
            loans_table.read_with_superseded(), incoming_changes, "loan_id"
        )
        stored_loans = materialize(
            last_per_key(stored_loans, ["loan_id"], LOAN_LOG.order)
        )
        newer_changes = materialize(
            get_newer_changes(incoming_changes, stored_loans, LOAN_LOG)
        )
        if not batch.is_in(ledger_table):
            exposure = _build_exposure_entries(
                newer_changes, stored_loans.join(newer_changes, "loan_id", "left_semi")
            )
            tiers = _build_tier_entries(batch.rows.where(~is_loan_change))
            new_entries = materialize(
                _aggregate_daily_entries(
                    exposure.unionByName(tiers, allowMissingColumns=True)
                )
            )
            stored_entries = materialize(
                filter_by_batch_keys(ledger_table.read(), new_entries, "account")
            )
            flagged_stored_entries = stored_entries.withColumn(IS_NEW, lit(False))
            entries = new_entries.withColumn(IS_NEW, lit(True)).unionByName(
                flagged_stored_entries
            )
            if not batch.is_in(report_table):
                update_totals(
                    report_table, batch, entries, _build_report, ["risk_tier"]
                )
            sort_keys = ("account", "day")
            net_entries = (
                _aggregate_daily_entries(entries)
                .repartitionByRange(*sort_keys)
                .sortWithinPartitions(*sort_keys)
            )
            ledger_table.upsert(
                net_entries, "account", removed=new_entries, progress=batch.progress
            )
        loans_table.upsert(
            newer_changes.sortWithinPartitions("loan_id"),
            "loan_id",
            progress=batch.progress,
        )

    loan_changes = read_stream(spark, data_dir, "loan_changes", files_per_batch)[
        list(_LOAN_STATE_SCHEMA)
    ]
    customer_changes = read_stream(
        spark, data_dir, "customer_changes", files_per_batch
    ).select(
        "customer_id",
        *CUSTOMER_LOG.order,
        CUSTOMER_LOG.value("risk_tier").alias("tier"),
    )
    stream = loan_changes.unionByName(customer_changes, allowMissingColumns=True)
    run_stream(
        stream,
        warehouse,
        "report",
        process_batch,
        [report_table, ledger_table, loans_table],
        every_seconds,
    )
    return report_table.read()


def _build_exposure_entries(
    newer_changes: DataFrame, superseded_changes: DataFrame
) -> DataFrame:
    """Return signed principal (``amount``) and loan count (``facts``) deltas, dated at origination."""
    signed_changes = newer_changes.withColumn("sign", lit(1)).unionByName(
        superseded_changes.withColumn("sign", lit(-1))
    )
    return signed_changes.where(~LOAN_LOG.is_delete()).selectExpr(
        "customer_id",
        "origination_date AS day",
        "sign * principal_amount AS amount",
        "sign AS facts",
    )


def _build_tier_entries(changes: DataFrame) -> DataFrame:
    day = col("changed_at").cast("date").alias("day")
    return changes.select("customer_id", day, *CUSTOMER_LOG.order, "tier")


def _aggregate_daily_entries(entries: DataFrame) -> DataFrame:
    """Aggregate entries by customer and day. Only a day's last change can determine a loan's tier."""
    return (
        entries.groupBy("customer_id", "day")
        .agg(
            total("amount").alias("amount"),
            zeroifnull(F.sum("facts")).alias("facts"),
            F.max(struct(*CUSTOMER_LOG.order, "tier")).alias("last"),
        )
        .where("amount != 0 OR facts != 0 OR last.change_id IS NOT NULL")
        .withColumn("account", fill_null(col("customer_id").cast("string"), ""))
        .select("account", "customer_id", "day", "amount", "facts", "last.*")
    )


def _build_report(entries: DataFrame) -> DataFrame:
    is_exposure = (col("amount") != 0) | (col("facts") != 0)
    validity_columns = {"valid_from": col("day"), "valid_to": lit(None)}
    tiers = entries.where("change_id IS NOT NULL").withColumns(validity_columns)
    exposure = entries.where(is_exposure).select(
        "customer_id", "day", "amount", "facts"
    )
    unpivot_expr = "stack(2, 1, current.tier, 2, version.tier) AS (scd_type, risk_tier)"
    totals = (
        Timeline.of(tiers, "customer_id", ["tier"], CUSTOMER_LOG.order)
        .lookup(exposure, "day")
        .selectExpr(unpivot_expr, "amount", "facts")
    )
    return pivot_by_scd_type(totals, "risk_tier").withColumnsRenamed(REPORT_COLUMNS)
