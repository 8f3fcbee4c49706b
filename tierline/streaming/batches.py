"""Apply micro-batches to warehouse tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tierline.scratch import scratch_scope
from tierline.sources.table import Table
from tierline.sources.warehouse import STREAMS, Warehouse

FILES_PER_BATCH = 1_000
IS_NEW = "_is_new"

_BATCH = "_batch"
# State is sorted by key, and a lookup reads a whole Parquet page per key, so pages are kept small.
_ROWS_PER_PAGE = 1_000


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch identified by ``mark``, which stays the same when Spark replays it on restart.

    A table records ``mark`` in the commit that applies the batch, which makes replays idempotent.
    """

    rows: DataFrame
    mark: str

    @property
    def progress(self) -> dict:
        return {"batch": self.mark}

    def is_in(self, table: Table) -> bool:
        return table.head.progress.get("batch") == self.mark

    def append(self, log_table: Table, df: DataFrame) -> None:
        """Append rows tagged with this batch's ``mark``, unless the log already has the batch."""
        if not self.is_in(log_table):
            log_table.append(
                df.withColumn(_BATCH, lit(self.mark)), progress=self.progress
            )

    def read(self, log_table: Table) -> DataFrame:
        """Read the full log, with ``_is_new`` set to true for this batch's rows."""
        return (
            log_table.read().withColumn(IS_NEW, col(_BATCH) == self.mark).drop(_BATCH)
        )


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[MicroBatch], None],
    tables: Sequence[Table],
    every_seconds: float | None,
) -> None:
    """Call ``apply_batch`` on each micro-batch, checkpointing in the warehouse under ``name``.

    ``tables`` lists the tables that ``apply_batch`` writes, ending with the one it commits last.
    Folders that this run supersedes are deleted one batch later, so readers have time to finish.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = MicroBatch(batch_df, f"{query_id}/{batch_id}")
        if batch.is_in(tables[-1]):
            # Force evaluation: Spark only updates streaming state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        # Each stream has its own session, so this setting only affects its batches' writes.
        batch_df.sparkSession.conf.set("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        for table in tables:
            table.remove_own_stale_folders()
        with scratch_scope(warehouse.spark):
            apply_batch(batch)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = writer.option(
        "checkpointLocation", warehouse.path(f"{name}_position", STREAMS)
    )
    if every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    writer.start().awaitTermination()


def update_totals(
    table: Table,
    batch: MicroBatch,
    affected_df: DataFrame,
    compute_totals: Callable[[DataFrame], DataFrame],
    group_cols: Sequence[str],
) -> None:
    """Incrementally update totals that are additive across keys, given the affected keys' log rows.

    Those keys' contributions from before the batch are retracted and their current contributions
    are added. Groups whose totals have all returned to zero are removed.
    """
    totals_df = compute_totals(affected_df)
    if table.exists:
        measures = [field for field in totals_df.schema if field.name not in group_cols]
        previous_totals_df = compute_totals(affected_df.where(~col(IS_NEW)))
        retractions_df = previous_totals_df.withColumns(
            {m.name: -col(m.name) for m in measures}
        )
        totals_df = (
            totals_df.unionByName(retractions_df)
            .unionByName(table.read())
            .groupBy(*group_cols)
            .agg(*(F.sum(m.name).cast(m.dataType).alias(m.name) for m in measures))
            .where(" OR ".join(f"{m.name} != 0" for m in measures))
        )
    table.replace(totals_df, progress=batch.progress)
