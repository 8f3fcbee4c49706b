"""Freshness gap detection for the customer CDC stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    floor,
    lag,
    struct,
)

from tierline.functions.time import EPOCH, hours_between, timestamp_literal
from tierline.operators.quality import freshness_status
from tierline.operators.skew import salted_join
from tierline.plans.book import Book
from tierline.plans.quality import ERROR_HOURS, WARN_HOURS
from tierline.sources.delivered import read_stream
from tierline.sources.warehouse import AUDIT, STREAMS, Warehouse
from tierline.streaming.batches import FILES_PER_BATCH, MicroBatch, run_stream

_GAPS_SCHEMA = (
    "last_synced_at timestamp_ntz, resumed_at timestamp_ntz, gap_hours double, status string, "
    "backlog_changes bigint"
)


def stream_freshness_gaps(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    warn_hours: float = WARN_HOURS,
    error_hours: float = ERROR_HOURS,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: float | None = None,
) -> DataFrame:
    """Maintain ``audit.freshness_gaps``, with one row per sync gap longer than ``warn_hours``.

    ``backlog_changes`` counts the changes synced at the timestamp when the stream resumed. Changes
    are grouped into time buckets of ``warn_hours``. A longer gap cannot fit within one bucket, so
    only the changes at each bucket's earliest and latest sync timestamps are stored.
    """
    warehouse = Book(spark, data_dir, warehouse).warehouse
    log_table = warehouse.kept_table("freshness_log", STREAMS)
    gaps_table = warehouse.kept_table("freshness_gaps", AUDIT, _GAPS_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        min_max = array(F.min("_synced_at"), F.max("_synced_at")).alias("edges")
        sync_bounds = (
            batch.rows.groupBy("slot")
            .agg(min_max)
            .select(explode("edges").alias("_synced_at"))
        )
        batch.append(
            log_table, salted_join(batch.rows, sync_bounds, ["_synced_at"], "left_semi")
        )
        gaps_table.replace(
            _find_sync_gaps(batch.read(log_table), warn_hours, error_hours),
            progress=batch.progress,
        )

    time_bucket = floor(
        hours_between(timestamp_literal(EPOCH), col("_synced_at")) / warn_hours
    )
    stream = read_stream(spark, data_dir, "customer_changes", files_per_batch)
    stream = stream.select("change_id", "_synced_at", time_bucket.alias("slot"))
    run_stream(
        stream,
        warehouse,
        "freshness",
        process_batch,
        [log_table, gaps_table],
        every_seconds,
    )
    return gaps_table.read()


def _find_sync_gaps(
    changes: DataFrame, warn_hours: float, error_hours: float
) -> DataFrame:
    # This unpartitioned window has one row per bucket, so it grows with time span, not data volume.
    previous_synced_at = lag("last").over(Window.orderBy("slot"))
    gap_hours = hours_between(col("last_synced_at"), col("first._synced_at"))
    return (
        changes.groupBy("slot", "_synced_at")
        .agg(count_distinct("change_id").alias("backlog_changes"))
        .groupBy("slot")
        .agg(
            F.min(struct("_synced_at", "backlog_changes")).alias("first"),
            F.max("_synced_at").alias("last"),
        )
        .withColumn("last_synced_at", previous_synced_at)
        .where(gap_hours > warn_hours)
        .select(
            "last_synced_at",
            col("first._synced_at").alias("resumed_at"),
            gap_hours.alias("gap_hours"),
            freshness_status(gap_hours, warn_hours, error_hours).alias("status"),
            "first.backlog_changes",
        )
    )
