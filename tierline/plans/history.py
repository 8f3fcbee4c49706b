"""Auditing and correcting the stored customer history."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, struct, when

from tierline.functions.versions import has_duration, surrogate_key
from tierline.operators import intervals
from tierline.operators.ordered import OrderedRows
from tierline.operators.overlay import overlay_changes
from tierline.operators.ranking import last_per_key
from tierline.operators.skew import find_hot_join_keys, salted_join
from tierline.plans.book import Book
from tierline.sources.schemas import CUSTOMER_ATTRIBUTES
from tierline.sources.warehouse import AUDIT, Warehouse

log = logging.getLogger(__name__)

_TIER_VERSION_COLUMNS = ("scd_id", "risk_tier", "valid_from", "valid_to")


def history_listing(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List each customer's versions in order, numbered from 1, for auditing."""
    versions = (
        Book(spark, data_dir, warehouse)
        .versions()
        .select("customer_id", *_TIER_VERSION_COLUMNS)
    )
    return (
        intervals.add_version_numbers(versions, "customer_id")
        .select("customer_id", "version_no", *_TIER_VERSION_COLUMNS)
        .orderBy("customer_id", "version_no")
    )


def history_tier_spells(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge versions into contiguous intervals per customer and tier, ignoring other attributes."""
    versions = Book(spark, data_dir, warehouse).versions()
    return intervals.merge_intervals(versions, ["customer_id", "risk_tier"])


def attribute_change_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List each customer attribute change with its timestamp and old and new values as strings."""
    versions = Book(spark, data_dir, warehouse).versions()
    return intervals.get_attribute_changes(
        versions, "customer_id", list(CUSTOMER_ATTRIBUTES)
    )


def history_repair(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Remove overlaps from the snapshot in one commit, so that no loan matches multiple versions.

    Retained versions keep their surrogate keys and are returned with a ``was_trimmed`` flag.
    Dropped versions are upserted into ``audit.dropped_versions`` before the snapshot changes, so
    none are lost if the job is interrupted.
    """
    book = Book(spark, data_dir, warehouse)
    snapshot = book.inherited_snapshot()
    table = snapshot.table
    original_df = snapshot.table.read()
    repaired_df = intervals.repair_overlaps(original_df, "customer_id")
    folders = table.write(repaired_df)

    retained_df = table.read_folders(folders, repaired_df.schema)
    dropped_df = salted_join(
        original_df, retained_df.select("scd_id"), ["scd_id"], "left_anti"
    ).distinct()
    audit_table = book.warehouse.table("dropped_versions", AUDIT)
    observation = Observation()
    audit_table.upsert(
        dropped_df.observe(observation, count("*").alias("dropped")), "scd_id"
    )
    if snapshot.buckets:
        snapshot.replace(retained_df.select(original_df.columns))
    else:
        table.commit(folders, original_df.schema)
    log.info("the repair dropped %d versions", observation.get["dropped"])
    return retained_df


def history_backfill(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply backdated tier updates to the history by splitting the versions they fall in.

    An update applies from its timestamp until that version ends or the next update starts. The
    segments replace the snapshot's versions in one commit, so the next mart build includes them.
    A version's first segment keeps its surrogate key. ``audit.backfilled_tiers`` maps each segment
    to its source version and update, and ``audit.unplaced_tier_updates`` lists the updates that
    match no version.
    """
    book = Book(spark, data_dir, warehouse)
    snapshot = book.snapshot()
    history = book.versions()
    tier_history = history.select("customer_id", *_TIER_VERSION_COLUMNS)
    updates = book.delivered("tier_updates").drop("reason")
    changes = updates.select(
        "customer_id",
        col("updated_at").alias("valid_from"),
        struct("update_id", "new_tier").alias("state"),
    )
    ordered_changes = OrderedRows.of(
        changes, ["customer_id"], ["valid_from"], tiebreak=["state"]
    )
    versions = tier_history.distinct().withColumn("version_from", col("valid_from"))
    hot_keys = find_hot_join_keys(tier_history, updates, ["customer_id"])
    segments = overlay_changes(
        versions.where(has_duration()), ordered_changes, "customer_id", hot_keys
    ).unionByName(versions.where(~has_duration()), allowMissingColumns=True)
    has_update = col("state_from") >= col("version_from")
    backfilled_df = segments.select(
        col("scd_id").alias("source_scd_id"),
        "customer_id",
        when(has_update, col("state.new_tier"))
        .otherwise(col("risk_tier"))
        .alias("risk_tier"),
        "valid_from",
        "valid_to",
        when(has_update, col("state.update_id")).alias("update_id"),
    )
    backfilled_df = book.warehouse.publish("backfilled_tiers", backfilled_df, AUDIT)

    latest_updates = last_per_key(updates, ["customer_id", "updated_at"], ["update_id"])
    unmatched_df = latest_updates.join(
        backfilled_df.select("update_id").distinct(), "update_id", "left_anti"
    )
    book.warehouse.publish("unplaced_tier_updates", unmatched_df, AUDIT)
    snapshot.replace(_segments_to_versions(backfilled_df, history))
    return backfilled_df


def _segments_to_versions(segments: DataFrame, history: DataFrame) -> DataFrame:
    """Join each segment to its source version to restore the remaining history columns.

    Segments after the first derive their key from the source version's key, since one update may
    split several versions.
    """
    source_versions = history.withColumnsRenamed(
        {"scd_id": "source_scd_id", "valid_from": "version_from"}
    )
    attributes_df = source_versions.drop(
        "customer_id", "risk_tier", "valid_to"
    ).distinct()
    source_key = col("source_scd_id")
    start = col("valid_from")
    is_first = start == col("version_from")
    scd_columns = {
        "scd_id": when(is_first, source_key).otherwise(
            surrogate_key(source_key, start)
        ),
        "updated_at": when(is_first, col("updated_at")).otherwise(start),
    }
    return salted_join(segments, attributes_df, ["source_scd_id"]).withColumns(
        scd_columns
    )[history.columns]


def surrogate_key_remap(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Map each surrogate key to its value after a snapshot reset, and count the loans that use it.

    ``new_scd_id`` is the key of the rebuilt version with the same customer and ``valid_from``. It
    is null if the current source cannot reproduce the version, which would orphan its loans.
    """
    book = Book(spark, data_dir, warehouse)
    join_keys = ["customer_id", "valid_from"]
    existing_df = book.versions().select(col("scd_id").alias("old_scd_id"), *join_keys)
    rebuilt_df = (
        book.customers()
        .select("customer_id", col("updated_at").alias("valid_from"))
        .distinct()
        .withColumn("new_scd_id", surrogate_key(col("customer_id"), col("valid_from")))
    )
    loans_per_key = (
        book.timeline("scd_id")
        .lookup(
            book.loans().select("customer_id", "origination_date"), "origination_date"
        )
        .groupBy(col("version.scd_id").alias("old_scd_id"))
        .agg(count("*").alias("loan_count"))
    )
    return (
        salted_join(existing_df, rebuilt_df, join_keys, "left")
        .dropDuplicates(["old_scd_id"])
        .join(loans_per_key, "old_scd_id", "left")
        .select("old_scd_id", "customer_id", "new_scd_id", "loan_count")
        .fillna(0, ["loan_count"])
    )
