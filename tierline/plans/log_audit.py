"""Reconciling the customer change log against the full extracts before it replaces them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when

from tierline.errors import report_check_failure
from tierline.functions.time import timestamp_literal
from tierline.functions.values import differs, first_matching_condition, fill_null
from tierline.plans.book import CUSTOMER_LOG, Book
from tierline.sources.schemas import CUSTOMER_ATTRIBUTES
from tierline.sources.warehouse import AUDIT, Warehouse

# Number of runs for which customer state is computed in a single scan of the change log.
RUNS_PER_PASS = 16

_FINDINGS_SCHEMA = (
    "extracted_at timestamp_ntz, customer_id bigint, mismatch string, cause string"
)


def change_log_reconciliation(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """List mismatches between each run's extract and the change log received up to that run.

    The ``cause`` is ``stale_extract`` if the log had a change made after the extract was synced,
    or ``late_change`` if the missing change arrived after the run. If applying all changes up to
    the sync still does not reproduce the extract's row, it is ``unexplained``, which fails the
    check. The results are written to ``audit.log_mismatches``.
    """
    book = Book(spark, data_dir, warehouse)
    sync_times = book.extracts.groupBy("extracted_at").agg(
        F.max("_synced_at").alias("synced_at")
    )
    runs, folders = sorted(sync_times.collect()), []
    table = book.warehouse.kept_table("log_mismatches", AUDIT, _FINDINGS_SCHEMA)
    for offset in range(0, len(runs), RUNS_PER_PASS):
        folders += table.write(
            _find_mismatches(book, runs[offset : offset + RUNS_PER_PASS])
        )
    table.commit(folders, table.schema)
    if unexplained_count := table.read().where("cause = 'unexplained'").count():
        report_check_failure(
            f"{unexplained_count} disagreements of log and extracts are unexplained",
            strict,
        )
    return table.read()


def _find_mismatches(book: Book, runs: Sequence[Row]) -> DataFrame:
    change = struct(
        *CUSTOMER_LOG.order, CUSTOMER_LOG.state(CUSTOMER_ATTRIBUTES).alias("state")
    )

    def get_state_as_of(run: Row) -> Column:
        run_at = timestamp_literal(run.extracted_at)
        synced_at = timestamp_literal(run.synced_at)
        return struct(
            run_at.alias("extracted_at"),
            synced_at.alias("synced_at"),
            F.max(when(col("_synced_at") <= run_at, change)).alias("known"),
            F.max(when(col("changed_at") <= synced_at, change)).alias("settled"),
        )

    log_states_df = (
        book.delivered("customer_changes")
        .groupBy("customer_id")
        .agg(array(*map(get_state_as_of, runs)).alias("runs"))
        .select("customer_id", inline("runs"))
    )
    in_batch = col("extracted_at").between(
        *(timestamp_literal(runs[i].extracted_at) for i in (0, -1))
    )
    attributes = struct(*CUSTOMER_ATTRIBUTES).alias("extracted")
    extracts = book.extracts.where(in_batch).select(
        "extracted_at", "customer_id", attributes
    )

    log_state = col("known.state")
    extract_state = col("extracted")
    mismatch_conditions = {
        "extract_only": log_state.isNull(),
        "log_only": extract_state.isNull(),
    }
    cause_conditions = {
        "unexplained": differs(col("settled.state"), extract_state),
        "stale_extract": col("known.changed_at") > col("synced_at"),
    }
    return (
        log_states_df.join(extracts.distinct(), ["extracted_at", "customer_id"], "full")
        .where(differs(log_state, extract_state))
        .select(
            "extracted_at",
            "customer_id",
            fill_null(first_matching_condition(mismatch_conditions), "differs").alias(
                "mismatch"
            ),
            fill_null(first_matching_condition(cause_conditions), "late_change").alias(
                "cause"
            ),
        )
    )
